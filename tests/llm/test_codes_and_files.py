"""Vector codes, token files and spelling variants against brute-force versions, on small made-up rows."""

import io
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import codebooks, spelling, token_files


def brute_codes(vectors: list[list[float]], rounds: int) -> tuple[list[list[int]], list[int], list[list[list[int]]]]:
    """Codes, errors and codebooks by comparing every part with every entry in whole numbers."""
    width = len(vectors[0]) // 4
    parts = [[[int(np.floor(1024 * x)) for x in v[k * width : (k + 1) * width]] for v in vectors] for k in range(4)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[list(p) for p in own[:256]] for own in parts]
    nearest = lambda p, book: min(range(len(book)), key=lambda j: (distance(p, book[j]), j))
    for _ in range(rounds):
        for own, book in zip(parts, books):
            chosen = [nearest(p, book) for p in own]
            for j in set(chosen):
                members = [p for p, c in zip(own, chosen) if c == j]
                book[j] = [sum(x) // len(members) for x in zip(*members)]
    codes = [[nearest(p, book) for p in own] for own, book in zip(parts, books)]
    errors = [sum(distance(parts[k][i], books[k][codes[k][i]]) for k in range(4)) for i in range(len(vectors))]
    return [list(c) for c in zip(*codes)], errors, books


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(rng.normal(size=8) * (1 + k % 3)).round(2).tolist() for k in range(300)]
    vectors[7] = vectors[3]
    rows = [(k, v, None if k % 3 else k % 2, "own") for k, v in enumerate(vectors)]
    odd = [(900, None, 1, ""), (901, [], 1, ""), (902, [None] * 8, 1, ""), (903, [float("nan")] * 8, 1, ""), (904, [float("inf")] * 8, 1, ""), (905, [1.0] * 4, 1, "")]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>, label int, code string").repartition(5)
    codes, books = codebooks.compress_vectors(table)
    found = {r.id: r for r in codebooks.with_label_errors(codes).collect()}
    wanted, errors, brute_books = brute_codes(vectors, codebooks.ROUNDS)
    assert books.astype(int).tolist() == brute_books
    assert [list(found[k].code) for k in range(300)] == wanted and len(found) == 300
    assert [found[k].error for k in range(300)] == errors
    by_label = Counter()
    for (_, _, label, _), error in zip(rows, errors):
        by_label[label] += error
    assert all(r.label_error == by_label[r.label] for r in found.values())


def test_vector_codes_of_few_and_no_rows(spark):
    schema = "id long, vector array<float>, label int"
    codes, books = codebooks.compress_vectors(spark.createDataFrame([], schema))
    assert codebooks.with_label_errors(codes).count() == 0 and books.size == 0
    same = spark.createDataFrame([(None, [0.5] * 4, None)] * 3, schema)
    assert [(bytes(r.code), r.error) for r in codebooks.compress_vectors(same)[0].collect()] == [(b"\0\0\0\0", 0)] * 3
    with pytest.raises(ValueError, match="no 4 equal parts"):
        codebooks.compress_vectors(spark.createDataFrame([(1, [0.5] * 6, None)], schema))


def test_blocks_keep_every_id():
    rng = np.random.default_rng(2)
    for ids in ([0], [7] * 100, [2**32 - 1, 0, 5], rng.integers(0, 50_000, 4096), np.append(rng.integers(0, 9, 500), 2**31), [2**32 - 1] * 3):
        ids = np.array(ids, dtype="<u4")
        assert (token_files.unpack_block(memoryview(token_files.pack_block(ids))) == ids).all()


def test_a_cut_file_is_refused():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    writer.add([5, None], np.arange(10, dtype="<u4"), np.array([4, 10]))
    writer.close()
    index = token_files.read_index(pa.BufferReader(out.getvalue()))
    assert index.documents == [5, None] and index.first_ids.tolist() == [0, 4, 10]
    with pytest.raises(ValueError, match="cut off"):
        token_files.read_index(pa.BufferReader(out.getvalue()[:-1]))


def test_token_files_give_back_every_document(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    texts = [None, "", "Some words, 12 of them!", "an end<|endoftext|> of text", "not <|EndOfText|> though", "é<|ENDOFTEXT|>", "\n", "word " * 9000, "x" * 3000]
    rows = [(k, t, "own") for k, t in enumerate(texts)] + [(3, texts[3], "own"), (None, "no id", "own"), (None, None, "own")]
    table = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    files = token_files.write_token_files(table, str(tmp_path), path).checkpoint()
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, None, None]
    at = 0
    for r in found:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert (r.start, r.n_tokens) == (at, len(ids))
        if r.doc_id is not None:
            assert ids == [*encoder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, token_files.END_ID]
        at += len(ids)
    empty = token_files.write_token_files(table.limit(0), str(tmp_path), path).checkpoint()
    assert token_files.read_token_files(empty).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("block", [2048, 3])
def test_spelling_variants_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("abc"), n)) for n in (5, 6, 7, 8, 9) for _ in range(60)} | {"señal", "señales", "seÑal", "l" * 400, "l" * 401}
    counts = {w: int(rng.integers(1, 40)) for w in sorted(words)}
    texts = [(" ".join(w.upper() if w.isascii() else w for w in [word] * n) + ", the 1st\n",) for word, n in counts.items()]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([*texts, (None,), ("",)], "text string")).collect()}
    counts = {w: n for w, n in counts.items() if n >= spelling.MIN_COUNT}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    assert set(found) == set(counts) and form
    for word, row in found.items():
        root = word
        while root in form:
            root = form[root]
        assert tuple(row) == (word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))


def test_no_text_has_no_spelling_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("alone alone alone",)], "text string").withColumn("word", spelling.F.lit(1))).count() == 1
