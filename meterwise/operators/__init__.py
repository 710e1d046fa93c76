"""DataFrame -> DataFrame operators, composed by the jobs in ``plans``."""
