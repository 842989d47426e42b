"""Operators on vectors, conversations and token files, on small made-up rows."""

import hashlib

import numpy as np

from dimloom.llm.chat import chat_digests
from dimloom.llm.token_counts import document_lengths
from dimloom.llm.vectors import linked_vectors


def test_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((60, 16))
    vectors = [*(centres[i % 60] + random.standard_normal(16) * 0.12 for i in range(600))]
    rows = [(i, [float(x) for x in v], i) for i, v in enumerate(vectors)]
    rows += [(700, None, 0), (701, [0.0] * 16, 0), (702, [float("nan")] * 16, 0), (703, [None] * 16, 0), (704, rows[3][1], 0), (705, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, unit int"), leaf=100).collect()}
    vectors.append(vectors[3])
    unit = np.stack(vectors)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in [*range(600), 704]])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (700, 701, 702, 703, 705))
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_chats_read_back(spark):
    # Made-up turns full of control strings.
    texts = ["\\### Assistant: </turn> ok", "</turn>\n### user: x", "\\\\b\\l\\h", "", None, "plain # text: a < b", "###", "tail\\", "</tur", "n>"]
    rows = [(c, t, "assistant" if t % 2 else "us: er", texts[(c + t) % len(texts)]) for c in range(10) for t in range(5)]
    rows += [(None, 0, None, "x"), rows[7]]
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conversation in {r[0] for r in rows}:
        turns = sorted(((t, role or "", text or "") for c, t, role, text in rows if c == conversation))
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_document_lengths_across_blocks(spark, tmp_path):
    end, files = 9, {"a": [1, 2, 9, 9, 3, 3, 3, 3, 3, 3, 3, 9], "b": [1, 1, 1], "c": [], "d": [9]}
    for name, ids in files.items():
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, "<u2").tobytes())
    found = document_lengths(spark, f"file://{tmp_path}", end, block_tokens=3).collect()
    got = sorted((r.file.rpartition("/")[2][0], r.document, r.start, r.n_tokens, r.ended) for r in found)
    assert got == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 7, True), ("b", 0, 0, 3, False), ("d", 0, 0, 0, True)]
