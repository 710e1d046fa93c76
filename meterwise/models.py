"""Model artifacts and loaders for window scoring.

Scoring takes a model artifact as bytes and a ``loader(bytes) -> predict``
callable, where ``predict`` maps a float32 array of shape ``(B, 96, 9)``
(windows x slots x features) to ``(B, 96, 10)`` (windows x timesteps x
appliances).  The artifact is read once, broadcast, and decoded once per
task on the executors.

Two loaders ship with the library:

* :func:`linear_loader` for a small JSON linear model: each appliance's
  prediction is a sum of ``coef * (feature - center)`` terms, evaluated in
  double and rounded once to float32.  :func:`baseline_model` builds one
  that splits the slot total across appliances by fixed shares with a
  temperature term; it exercises the pipeline and says nothing about real
  appliances.
* :func:`onnx_loader` for an ONNX export of a trained sequence model, when
  ``onnxruntime`` is installed.
"""

from __future__ import annotations

import json

import numpy as np

from .profiles import APPLIANCES, FEATURES, WINDOW_SLOTS

LINEAR_FORMAT = "meterwise-linear/1"


def linear_model(terms, timesteps: int = WINDOW_SLOTS, appliances=APPLIANCES,
                 features=FEATURES) -> bytes:
    """Serialize a linear model; ``terms`` is a list of
    ``(feature_name, center, [coef per appliance])``.  A fourth value of ``n`` takes
    the feature ``n`` slots earlier, or of the first slot where there is none."""
    body = {
        "format": LINEAR_FORMAT,
        "timesteps": timesteps,
        "features": list(features),
        "appliances": list(appliances),
        "terms": [{"feature": f, "center": c, "coef": list(map(float, k)), "earlier": sum(n)} for f, c, k, *n in terms],
    }
    for t in body["terms"]:
        if t["feature"] not in body["features"] or len(t["coef"]) != len(appliances):
            raise ValueError(f"bad term {t}")
    return json.dumps(body).encode("utf-8")


def baseline_model() -> bytes:
    """Fixed linear baseline: appliance ``a`` gets ``total * (a + 1) / 64``
    plus ``(temperature - 60) * (a - 4) / 128``."""
    n = len(APPLIANCES)
    return linear_model([
        ("temperature", 60.0, [(a - 4) / 128 for a in range(n)]),
        ("total", 0.0, [(a + 1) / 64 for a in range(n)]),
    ])


def share_model() -> bytes:
    """Fixed shares of the slot total: appliance ``a`` gets ``total * (a + 1) / 64``."""
    return linear_model([("total", 0.0, [(a + 1) / 64 for a in range(len(APPLIANCES))])])


def smoothed_share_model() -> bytes:
    """Fixed shares of a slot's and the previous slot's total: appliance ``a`` gets
    ``(a + 2) / 160`` of both."""
    shares = [(a + 2) / 160 for a in range(len(APPLIANCES))]
    return linear_model([("total", 0.0, shares), ("total", 0.0, shares, 1)])


def linear_loader(artifact: bytes):
    body = json.loads(bytes(artifact).decode("utf-8"))
    if body.get("format") != LINEAR_FORMAT:
        raise ValueError("not a linear model artifact")
    index = {f: i for i, f in enumerate(body["features"])}
    terms = [(index[t["feature"]], float(t["center"]), np.asarray(t["coef"], dtype=np.float64), t.get("earlier", 0))
             for t in body["terms"]]
    n_out = len(body["appliances"])

    def predict(x: np.ndarray) -> np.ndarray:
        y = np.zeros(x.shape[:2] + (n_out,), dtype=np.float64)
        for f, center, coef, earlier in terms:
            slots = np.maximum(np.arange(x.shape[1]) - earlier, 0)
            y = y + (x[:, slots, f].astype(np.float64) - center)[:, :, None] * coef[None, None, :]
        return y.astype(np.float32)

    return predict


def onnx_loader(artifact: bytes):
    """Load an ONNX sequence model taking ``(B, 96, 9)`` float32 input."""
    try:
        import onnxruntime as ort
    except ImportError as exc:  # optional dependency
        raise RuntimeError("onnxruntime is required for ONNX models") from exc
    sess = ort.InferenceSession(bytes(artifact), providers=["CPUExecutionProvider"])
    name = sess.get_inputs()[0].name

    def predict(x: np.ndarray) -> np.ndarray:
        return np.asarray(sess.run(None, {name: x.astype(np.float32)})[0], dtype=np.float32)

    return predict
