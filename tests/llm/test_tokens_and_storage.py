"""Round trips and invariants of tokens, packing, shards and archives."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from govlens.llm import bpe, packing, sharding, warc


def test_tree_encoding_equals_the_library():
    library = Tokenizer.from_file(bpe.default_tokenizer())
    pick = random.Random(3)
    alphabets = ["abcdefghij étñßÉ'’.,!?-#12Σσςİ́\x1c\n\t 한漢😀", "thereisanotinghe", "aeiou' .", "!'s\"."]
    for leaf, window in ((16, 16), (64, 16), (1024, 48)):
        encoder = bpe.TreeEncoder(library, leaf, window)
        texts = ["".join(pick.choice(a) for _ in range(pick.randint(0, leaf * 9))) for a in alphabets for _ in range(60)]
        texts += ["<|endoftext|>" * 40, "a" * 3000]
        expected = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert encoder.encode(texts) == expected


def test_a_very_long_word_is_encoded_in_parts():
    library, pick = Tokenizer.from_file(bpe.default_tokenizer()), random.Random(5)
    text = "".join(pick.choice("etaoinshrdlu") for _ in range(200_000))
    expected = np.array(library.encode(f"{text} x {text}", add_special_tokens=False).ids, "<u4").tobytes()
    assert bpe.TreeEncoder(library).encode([f"{text} x {text}"]) == [expected]


def test_tokens_of_odd_documents(docs, texts, no_docs):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    for row in bpe.encode_and_decode(docs, bpe.default_tokenizer()).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids, row.decoded) == (len(ids), ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.encode_and_decode(no_docs, bpe.default_tokenizer()).count() == 0


def test_packed_pieces(docs, texts, no_docs):
    library = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs, packing.default_tokenizer(), length=128).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for i, pieces in by_doc.items():
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 128)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    sizes, rooms = sorted((r.length for r in rows), reverse=True), []
    packing.best_fit(list(range(len(sizes))), sizes, [0] * len(sizes), rooms, 128)
    assert len(by_sequence) <= len(rooms)
    assert packing.pack_documents(no_docs, packing.default_tokenizer()).count() == 0


def _best_fit_count(sizes, length):
    rooms = []
    packing.best_fit(list(range(len(sizes))), sizes.tolist(), [0] * len(sizes), rooms, length)
    return len(rooms)


def test_evolution_beats_best_fit_where_three_documents_fill_a_sequence():
    pick = np.random.default_rng(2)
    for count in (20, 100, 700):
        large = pick.integers(380, 490, count)
        middle = pick.integers(250, (1024 - large) // 2 + 1)
        sizes = -np.sort(-np.concatenate([large, middle, 1024 - large - middle]))
        best = packing.evolve(sizes, [], seed=1)
        assert count <= best.max() + 1 < _best_fit_count(sizes, 1024)
        assert np.bincount(best, sizes).max() <= 1024 and len(best) == len(sizes)


def _fewest(sizes, length):
    """The fewest sequences, by trying every place for every document."""
    fewest = len(sizes)

    def place(rest, rooms):
        nonlocal fewest
        if len(rooms) >= fewest:
            return
        if not len(rest):
            fewest = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= rest[0]:
                place(rest[1:], rooms[:k] + [rooms[k] - rest[0]] + rooms[k + 1:])
        place(rest[1:], [*rooms, length - rest[0]])

    place(sizes, [])
    return fewest


def test_evolution_equals_exhaustive_search_on_small_pools():
    pick, better = np.random.default_rng(9), 0
    for seed in range(40):
        sizes = -np.sort(-pick.integers(15, 60, 10))
        fewest = _fewest(sizes.tolist(), 100)
        assert packing.evolve(sizes, [], seed, length=100).max() + 1 == fewest
        better += _best_fit_count(sizes, 100) > fewest
    assert better


def test_very_long_white_space_is_packed(spark):
    library = Tokenizer.from_file(packing.default_tokenizer())
    texts = {1: "a" + " " * 2_000_000 + "b", 2: "\n" * 2_000_000, 3: "\u3000" * 1_100_000 + "c <|endoftext|>"}
    rows = packing.pack_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string"), packing.default_tokenizer()).collect()
    for i, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert sum(p[2] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[start:start + length].tobytes()) == crc for _, start, length, crc in pieces)


def test_shards(docs, texts, no_docs):
    rows = sharding.assign_shards(docs, sharding.even_tree(40)).collect()
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(no_docs, sharding.even_tree(40)).count() == 0


def test_weighted_descent(spark):
    tree = {0: {0: {0: 1.0, 1: 3.0}}, 1: {0: {2: 2.0}, 1: {3: 2.0}}}
    heavier = {**tree, 1: {0: {2: 2.0}, 1: {3: 4.0}}}
    keys = spark.range(20_000).toDF("key")
    rows = sharding.with_shard(sharding.with_shard(keys, "key", tree, "a"), "key", heavier, "b").collect()
    assert np.bincount([r.a for r in rows]) / len(rows) == pytest.approx([1 / 8, 3 / 8, 2 / 8, 2 / 8], abs=0.02)
    # More weight for shard 3 draws rows into region 1 and, inside it, into shard 3's rack.
    moved = {(r.a, r.b) for r in rows if r.a != r.b}
    assert moved == {(0, 2), (0, 3), (1, 2), (1, 3), (2, 3)}

    def draw(key, path, weight):
        first = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42)
        return np.log(((xxhash.xxh64_intdigest(path.encode(), first) >> 11) + 0.5) / 2**53) / weight

    for r in rows[:200]:
        region = max(("/0", 4.0), ("/1", 4.0), key=lambda c: draw(r.key, *c))[0]
        below = [("/0/0/0", 1.0), ("/0/0/1", 3.0)] if region == "/0" else [("/1/0", 2.0), ("/1/1", 2.0)]
        path = max(below, key=lambda c: draw(r.key, *c))[0]
        assert r.a == {"/0/0/0": 0, "/0/0/1": 1, "/1/0": 2, "/1/1": 3}[path]


def test_archive_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 600 + "</p>"
    pages = {1: page, 2: page, 7: page, 3: "short", 4: "short", 5: None, 6: "", 8: "WARC/1.1\r\n\r\nx" * 200}
    rows = [(i, None if i == 3 else f"http://a.example/{i}\r\nX: y", html) for i, html in pages.items()]
    warc.write_archive(spark.createDataFrame(rows, "id long, uri string, payload string"), str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    records = warc.read_archive(spark, str(tmp_path / "a"))
    assert {r.id: bytes(r.payload).decode() for r in records.collect()} == {i: h or "" for i, h in pages.items()}
    got = {r.id: tuple(r)[1:] for r in warc.record_fields(records).collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        revisit = i in (1, 2)
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None)

    warc.write_warc_files(records.coalesce(1), str(tmp_path / "files"))
    stream = b"".join(p.read_bytes() for p in sorted((tmp_path / "files").glob("part-*")))
    found = []
    while stream:  # read the files by the length each header gives
        header, _, rest = stream.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert header.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        found.append((fields[b"WARC-Type"], rest[:size]))
        stream = rest[size + 4:]
    assert sorted(found) == sorted((b"revisit", b"") if i in (1, 2) else (b"response", (h or "").encode()) for i, h in pages.items())


def test_archive_reports_damage(spark, tmp_path):
    row = spark.createDataFrame([(1, "u", "text")], "id long, uri string, payload string")
    warc.write_archive(row, str(tmp_path / "a"))
    stored = spark.read.parquet(str(tmp_path / "a/payloads")).collect()
    spark.createDataFrame([(stored[0].digest, bytearray(b"tixt"), 1)], "digest string, payload binary, newest long").write.mode(
        "overwrite").parquet(str(tmp_path / "a/payloads"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, str(tmp_path / "a")).collect()


def test_pipeline(spark, sf_small, tmp_path):
    packed = corpus_pipeline.run(spark, sf_small)
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(left) < spark.read.parquet(f"{sf_small}/documents.parquet").count()
    schema = spark.read.parquet(f"{sf_small}/documents.parquet").schema
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "s", 0)], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, sf_small)
        assert kept.columns == schema.names and kept.count() <= 2
        assert stage(spark, odd.where("false"), sf_small).count() == 0
