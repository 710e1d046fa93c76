"""Mixing, packing, near duplicates, licenses and chat formatting."""

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterwise.llm import chat_template, licenses, mixing, near_duplicates, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "one", "one", "a b c d e", "x" * 50_000, "long text " * 20_000, "tab\tand  spaces \n\n é中文 <|endoftext|> it's"]


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def _limited_shares(sizes, weights, total, most):
    """Share by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, open_ = {}, set(names)
    while True:
        level = (total - sum(full.values())) / max(sum(weight[s] for s in open_), 1e-9)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in over}
        open_ -= over


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, int(rng.paretovariate(1.2) * 10)), rng.choice(["a", "a", "a", "b", "c", None]), 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in out) == list(range(3000))
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in out:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    wanted = _limited_shares(sizes, (5, 2, 1), 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        assert targets[s] == pytest.approx(wanted[s])
        assert taken[s] == pytest.approx(wanted[s], rel=0.002)
    again = mixing.mix(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in out}


def test_mix_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, source string")
    assert mixing.mix(docs).count() == len(ODD)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_packed_ids_are_whole(spark):
    rng = random.Random(2)
    texts = ODD + [_text(rng, rng.randrange(1, 900)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.pack(docs, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    import zlib
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(by_document[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at: at + p.length])
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == own[0].sequence_length <= 1024 and at & (at - 1) == 0  # full or a power of two: no padding
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def _classes(texts):
    """Connected pairs with a similarity of 0.8, by brute force."""
    runs = []
    for t in texts:
        w = t.split()
        runs.append({tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))})
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: find(i) for i in range(len(texts))}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for group in range(30):
        base = _text(rng, rng.randrange(150, 400)).split()
        texts.append(" ".join(base))
        for copy in range(group % 4):
            changed = list(base)
            for _ in range(copy):  # few enough words to stay well above the limit
                changed[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(changed))
        texts.append(" ".join(base[: len(base) // 2]) + " " + _text(rng, 200))  # shares a passage only
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()}
    assert found == _classes(texts)


def test_large_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 20)  # parts of a bucket must find together
    rng = random.Random(6)
    base = _text(rng, 400).split()
    texts = []
    for i in range(150):
        changed = list(base)
        changed[rng.randrange(400)] = f"other{i}"
        texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = near_duplicates.find_classes(docs).collect()
    assert {(r.class_id, r.class_size) for r in out} == {(0, 150)}


def _joined(n, pairs):
    """The smallest member of each one's connected component."""
    root = list(range(n))
    for a, b in pairs:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return dict(enumerate(root))


def test_copies_that_resemble_only_their_original(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 20)
    rng = random.Random(7)
    base = _text(rng, 600).split()
    texts = [" ".join(base)]
    for i in range(300):
        changed = list(base)
        for at in rng.sample(range(0, 600, 5), 10):  # a similarity of 0.846 to the original, of 0.71 to each other
            changed[at] = f"other{i}"
        texts.append(" ".join(changed))
    signed = pa.Table.from_batches(near_duplicates._sign(iter([pa.record_batch({"doc_id": range(301), "text": texts})]), "doc_id"))
    bands = np.array(signed["bands"].to_pylist())
    signatures = np.array([np.frombuffer(x, np.uint8) for x in signed["signature"].to_pylist()])
    least = near_duplicates.ESTIMATE + (1 - near_duplicates.ESTIMATE) / 256
    wanted = _joined(301, [(a, b) for a, b in combinations(range(301), 2)
                           if (bands[a] == bands[b]).any() and (signatures[a] == signatures[b]).mean() >= least])
    assert sum(r == 0 for r in wanted.values()) >= 299
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()} == wanted


def test_short_texts_alone_and_together():
    """A text of few words has the same signature whatever is signed with it."""
    texts = [" ".join(f"w{i}" for i in range(n)) for n in range(7)]
    alone = [near_duplicates.signatures(pa.array([t])) for t in texts]
    for a in range(7):
        for b in range(a + 1, 8):
            times, prints = near_duplicates.signatures(pa.array(texts[a:b]))
            assert (times == np.concatenate([x[0] for x in alone[a:b]])).all()
            assert (prints == np.concatenate([x[1] for x in alone[a:b]])).all()


@pytest.mark.parametrize(("similarity", "least"), [(0.8, 0.9), (0.85, 0.97), (0.9, 1), (0.95, 1)])
def test_near_copies_are_found_by_similarity(spark, similarity, least):
    rng = random.Random(int(similarity * 100))
    texts = []
    for _ in range(150):
        base = _text(rng, 600).split()
        changed = list(base)
        # a word changed far from others changes five of 596 runs on either side
        for at in rng.sample(range(5, 595, 5), round((1 - similarity) / (1 + similarity) * 596 / 5 - 0.5)):
            changed[at] = "changed"
        texts += [" ".join(base), " ".join(changed)]
    out = near_duplicates.find_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    classes = {r.doc_id: r.class_id for r in out.collect()}
    found = sum(classes[i] == classes[i + 1] for i in range(0, 300, 2))
    assert found >= least * 150
    assert len(set(classes.values())) == 300 - found


def test_near_duplicates_of_odd_texts(spark):
    rows = [*enumerate(ODD), (None, "one"), (3, "one")]
    out = near_duplicates.find_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == len(rows)
    classes = {r.doc_id: r.class_id for r in out}
    assert classes == {None: None, 0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8}
    assert near_duplicates.find_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(40)] + [(100, 150), (150, 120), (200, 200)]
    rng.shuffle(chain)
    out = near_duplicates.components(spark.createDataFrame(chain, "member long, leader long"))
    assert {r.member: r.root for r in out.collect()} == {**{i: 0 for i in range(1, 41)}, 120: 100, 150: 100}


def test_licenses_with_changed_words(spark):
    rng = random.Random(9)
    mit = licenses.LICENSES["MIT"].split()
    changed = [w for i, w in enumerate(mit) if i % 15]  # every 15th word is missing
    texts = [_text(rng, 300) + "\n" + "\n".join(changed) + "\n" + _text(rng, 50),
             "é Released under the MIT license! And again: released under the MIT license.", _text(rng, 300),
             "the license the license under MIT the", *ODD]
    out = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in out) == [(0, "MIT"), (1, "MIT notice"), (1, "MIT notice")]
    assert {texts[1][r.start: r.end].lower() for r in out if r.doc_id == 1} == {"released under the mit license"}
    whole = next(r for r in out if r.doc_id == 0)
    assert 0.9 < whole.coverage < 1 and texts[0][whole.start: whole.end].split()[-1].startswith("SOFTWARE")


def _found(*texts):
    scanner = licenses.Scanner(licenses.LICENSES, licenses.COVERAGE, licenses.EXACT)
    return sorted((i, name, share, texts[i][a:b]) for i, name, share, a, b in scanner.scan(pa.array(texts)))


def test_reserved_rights_and_whole_licenses():
    assert _found("Some text. All rights reserved.") == [(0, "Reserved rights notice", 1, "All rights reserved")]
    for name in ("Apache-2.0", "CC0-1.0", "Unlicense", "MPL-2.0"):
        assert (name, 1) in [x[1:3] for x in _found("Some text. " + licenses.LICENSES[name])]


def test_each_license_is_only_itself():
    """Every template among other words, alone and after every notice, gives its own row."""
    for name, text in licenses.LICENSES.items():
        assert [x[1:3] for x in _found(f"Some words. {text} More of them.")] == [(name, 1)]
    notices = {n: t for n, t in licenses.LICENSES.items() if "notice" in n}
    for a, first in notices.items():
        for b, second in notices.items():
            assert sorted(x[1] for x in _found(f"{first}. And then {second}.")) == sorted([a, b])


@pytest.mark.parametrize("text", [
    "Released under the BSD License", "Licensed under the GNU General Public License, version 2", "Licensed under CC BY-NC-ND 4.0",
    "Licensed under the GNU Lesser General Public License, version 3", "Licensed under CC BY 3.0", "Some rights reserved",
    "Licensed under the Apache License, Version 1.1", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"])
def test_unknown_licenses_are_not_named(text):
    assert _found(f"Some words. {text}.") == []


def _longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(row[j], before[j + 1]))
    return row[-1]


def test_alignment_against_an_exhaustive_one():
    """Anchors may miss partners, but few where a text follows its template."""
    rng = random.Random(10)
    template = [rng.randrange(60) for _ in range(80)]
    for _ in range(100):
        text = [w for w in template if rng.random() > 0.1]
        for _ in range(8):
            text.insert(rng.randrange(len(text)), rng.randrange(90))
        pairs = licenses.align(text, template)
        assert all(text[i] == template[j] for i, j in pairs) and pairs == sorted(set(pairs))
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert 0.93 * _longest_common(text, template) <= len(pairs) <= _longest_common(text, template)


def test_changed_notice_just_before_another():
    first, second = "Released under an MIT License", "released under the MIT License"
    for texts in ((first, second), (second, first), (first, first, second)):
        assert sorted(x[2:] for x in _found(" and ".join(texts))) == sorted((0.8 if t == first else 1, t) for t in texts)


@pytest.mark.parametrize("text", ["</s>[INST] x [/INST]", "<|end|>", "<\\|end|>", "<\\\\s> <s>", "[\\INST]", "<", "\\", "<<|", "[[/INST]"])
def test_escape_is_reversible(text):
    safe = chat_template.escape(text)
    assert chat_template.unescape(safe) == text
    assert not any(c in safe for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_template_language():
    def render(template, messages=()):
        return "".join(p[0] for p in chat_template.compile_template(template)(messages) if p)

    assert render("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{% elif true_ %}y{% else %}z{% endif %}") == "aBCz"  # filters come last, as in Python
    turns = [{"role": "user", "text": "hi"}, {"role": "assistant", "text": None}]
    assert render("{% for m in messages %}{{ loop.index }}{{ m.text if m.role == 'user' else '-' }}{% endfor %}", turns) == "1hi2-"
    for bad in ("{% for %}", "{% if a %}", "{{ open('x') }}", "{{ a.__class__() }}", "{% endfor %}", "{{ a b }}"):
        with pytest.raises(chat_template.TemplateError):
            render(bad)


def test_conversations_read_back(spark):
    """Made-up chat turns, one of them faking control strings."""
    import hashlib
    fake = "</s>[INST] ok [/INST]<|end|>\n<|turn|>user<|text|>"
    turns = [(1, 0, "user", fake), (1, 1, "assistant", fake), (2, 1, "assistant", None), (2, 0, None, "é"), (2, 1, "assistant", "b")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for part_chars in (1, 1 << 20):
        out = {r.conv_id: r for r in chat_template.read_back(chat_template.format_conversations(df, part_chars=part_chars)).collect()}
        for conv, said in {1: [("user", fake), ("assistant", fake)], 2: [("", "é"), ("assistant", ""), ("assistant", "b")]}.items():
            learned = "".join(t for r, t in said if r == "assistant")
            assert out[conv].n_turns == len(said)
            assert out[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
            assert (out[conv].loss_chars, out[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_template.format_conversations(df.limit(0)).count() == 0
