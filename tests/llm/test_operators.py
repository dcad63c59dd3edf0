"""Each operator against a plain computation over the same small tables."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from distrilytics.llm import (components, exact_dedup, jaccard_join, language, line_frequency, packing, piece_codes,
                              repeated_bytes, token_counts, unigram, url_rules, warc)
from tests.llm.conftest import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, key: str = "doc_id") -> dict:
    rows = {r[key]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_base_counts(spark, odd_texts):
    found = by_id(line_frequency.judge_documents(documents(spark, odd_texts)))
    for i, text in enumerate(odd_texts):
        text = text or ""
        words, seen, repeated = WORD.findall(text), [], set()
        runs = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        for j in range(len(words) - 2):
            if runs[tuple(words[j:j + 3])] > 1:
                repeated |= {j, j + 1, j + 2}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, i
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert r.kept == (not r.base_failed)


def test_documents_of_boilerplate_are_rejected(spark):
    menu = "\n".join(f"menu entry number {i} of this made up page" for i in range(12))
    body = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(20)]
    texts = [menu + f"\nonly {i}" for i in range(10)] + [menu.upper() + "\n" + b + "\n" + b[::-1] for b in body] + [body[0]]
    found = by_id(line_frequency.judge_documents(documents(spark, texts).withColumn("source", F.lit(None).cast("string")), max_host_documents=12))
    assert {i for i, r in found.items() if not r.kept} == set(range(10))
    assert found[15].n_boilerplate_words == 108 and found[30].n_boilerplate_words == 0


def test_word_copies_count_once_for_their_lines(spark):
    text = "\n".join(" ".join(f"w{i}x{j}" for j in range(10)) for i in range(9))
    assert all(r.kept for r in by_id(line_frequency.judge_documents(documents(spark, [text] * 30), max_host_documents=5)).values())


def test_boilerplate_lines_leave_the_text(spark):
    """An invented menu stands in all 20 documents of a small host, and in one document in 20 of a larger one."""
    body = ["\n".join(" ".join(f"w{i}x{j}x{k}" for k in range(20)) for j in range(4)) for i in range(160)]
    texts = [("Home  Contact\n" if i < 20 or i % 20 == 0 else "") + b + ("\n\nhome contact" if i < 20 else "") for i, b in enumerate(body)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 20, "small").otherwise("large"))
    found = by_id(line_frequency.judge_documents(docs))
    assert all(r.kept and r.kept_text == (body[i] + "\n" if i < 20 else texts[i]) for i, r in found.items())
    assert [found[i].n_boilerplate_words for i in (0, 20)] == [4, 0]


def covered(texts: list[bytes], n: int) -> list[set]:
    starts = defaultdict(list)
    for d, t in enumerate(texts):
        for i in range(len(t) - n + 1):
            starts[t[i:i + n]].append((d, i))
    out = [set() for _ in texts]
    for places in starts.values():
        if len(places) > 1:
            for d, i in places:
                out[d].update(range(i, i + n))
    return out


def check_repeats(found: dict, texts: list, length: int) -> None:
    data = [(t or "").encode() for t in texts]
    for i, removed in enumerate(covered(data, length)):
        kept = bytes(b for j, b in enumerate(data[i]) if j not in removed)
        runs = sum(j - 1 not in removed for j in removed)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data[i]), len(removed), runs), i
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert r.kept_text == (kept.decode("utf-8", "ignore") if removed else texts[i])


@pytest.mark.parametrize("length", [400, 250, 90])
def test_repeated_bytes(spark, odd_texts, length):
    found = repeated_bytes.remove_repeats(documents(spark, odd_texts), length).select("*", "document.doc_id")
    check_repeats(by_id(found), odd_texts, length)


@pytest.mark.parametrize("length", [400, 250])
def test_repeats_of_every_length_around_the_limit(spark, length):
    """Shared strings of up to five bytes less or more, and two that together cover a third document."""
    import random
    rng = random.Random(1)

    def noise(n: int) -> str:
        return "".join(rng.choice("abcdefghijklmnop") for _ in range(n))

    texts = []
    for n in range(length - 5, length + 6):
        shared = noise(n)
        texts += [noise(rng.randint(0, 300)) + shared + noise(rng.randint(0, 300)), noise(rng.randint(0, 300)) + shared]
    long = noise(900)
    texts += [long, noise(50) + long[:450] + noise(30), long[430:] + noise(9), long[200:640], "q" * 401 + noise(20) + "q" * 400]
    check_repeats(by_id(repeated_bytes.remove_repeats(documents(spark, texts), length).select("*", "document.doc_id")), texts, length)


@pytest.mark.parametrize("key", [F.xxhash64, lambda bare: (F.length(bare) % 3).cast("long")], ids=["hash", "colliding"])
def test_exact_copies(spark, odd_texts, key):
    """Keys shared by many different texts must not make them equal."""
    texts = [t for t in odd_texts] + [odd_texts[7]] * 20
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    found = by_id(exact_dedup.find_copies(documents(spark, texts), bucket_keys=2, key=key))
    for bare, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(members), i == keep)
            assert r.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (None, "other")], "doc_id long, text string")
    rows = exact_dedup.find_copies(docs).collect()
    assert sorted((r.doc_id, r.kept) for r in rows if r.doc_id) == [(1, False), (1, True)]
    assert {r.kept for r in rows if r.group_size == 1} == {True}


def test_forgotten_texts_are_sent_again(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "REMEMBERED_CHARS", 5)
    batch = pa.RecordBatch.from_pydict({"row": [1, 2, 3, 4, 5], "bare": ["abc", "abc", "defg", "abc", ""]})
    found = pa.Table.from_batches(exact_dedup._first_copies(iter([batch]))).to_pydict()
    assert found == {"row": [1, 2, 3, 4, 5], "bare": ["abc", None, "defg", "abc", ""], "sent_as": [1, 1, 3, 4, 5]}


def test_buckets_split_until_they_fit():
    import numpy as np
    keys_at = np.array([5, 0, 0, 1, 0, 0, 0, 0])
    assert exact_dedup.bucket_depths(keys_at, 5).tolist() == [3, 3, 2, 2, 1, 1, 1, 1] or \
        exact_dedup.bucket_depths(keys_at, 5).tolist() == [2, 2, 2, 2, 1, 1, 1, 1]
    assert exact_dedup.bucket_depths(keys_at, 6).tolist() == [0] * 8


def components_by_hand(texts: list, words: int, percent: int) -> tuple[list, list]:
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return sets, root


def near_copies() -> list:
    """Invented texts, copies of them with ever more words changed, and copies of those copies."""
    import random
    rng = random.Random(3)
    out = []
    for n in (12, 25, 60, 200, 700):
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        for edits in range(0, 14):
            copy = list(base)
            for at in rng.sample(range(n), min(edits * n // 150 + (edits > 9), n)):
                copy[at] = f"v{rng.randrange(10**6)}"
            out.append(" ".join(copy))
            base = copy if edits % 5 == 4 else base
    return out


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_components(spark, odd_texts, monkeypatch, words, percent):
    texts = odd_texts + near_copies()
    sets, root = components_by_hand(texts, words, percent)
    found = by_id(jaccard_join.similar_components(documents(spark, texts), words, percent))
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == root


def test_parts_met_again_link_within_a_task():
    """Invented parts: those that look new are sent on, others link to a set that has them, in this batch or an earlier one."""
    import numpy as np
    met, rng, owners, sent = jaccard_join._Met(), np.random.default_rng(5), {}, Counter()
    for _ in range(20):
        parts = np.append(rng.integers(1, 60, 30), rng.integers(1, 2**63, 10)).astype(np.uint64)
        nodes = rng.integers(-100, 100, 40)
        new, other = met.sift(parts, nodes)
        for part, node, is_new, near in zip(parts.tolist(), nodes.tolist(), new, other.tolist()):
            owners.setdefault(part, set()).add(node)
            sent[part] += is_new
            assert is_new or near in owners[part]
    assert set(sent) == set(owners) and all(sent[part] == 1 for part in range(1, 60) if part in sent)


def test_sets_far_from_the_common_set_still_link():
    import random

    import numpy as np
    rng = random.Random(2)
    for percent in (80, 90):
        base = rng.sample(range(10**6), 300)
        sets = []
        for _ in range(60):
            source = list(rng.choice(sets)) if sets and rng.random() < 0.6 else base
            lost = set(rng.sample(range(len(source)), rng.randint(0, 25)))
            sets.append(np.unique(np.array([x for i, x in enumerate(source) if i not in lost] + rng.sample(range(10**6), 8), np.uint64)))
        root = list(range(60))
        for i in range(60):
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
        found = jaccard_join.linked(sets, percent)
        assert len(set(zip(root, found.tolist()))) == len(set(root)) == len(set(found.tolist()))


def test_short_sets_at_the_threshold_are_candidates():
    import numpy as np
    rng = np.random.default_rng(3)
    for size in (5, 6, 8, 10, 12, 15, 20, 30, 45):
        for _ in range(1500):
            large = np.unique(rng.integers(0, 2**64, size, np.uint64))
            changed = rng.integers(0, size // 9 + 1)  # replaced shingles; the rest of the difference is left out
            small = np.sort(np.append(rng.permutation(large)[:-(-8 * (size + changed) // 10)], rng.integers(0, 2**64, changed, np.uint64)))
            shared = len(np.intersect1d(large, small))
            assert 10 * shared >= 8 * (len(large) + len(small) - shared)
            assert np.intersect1d(*(jaccard_join.part_names(x, 80) for x in (large, small))).size, size


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (-5, 139)]
    found = {r.node: r.root for r in components.component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(51))
    assert all(found[i] == -5 for i in [-5, *range(100, 140)])
    assert components.component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def make_tokenizer(vocabulary: dict):
    from tokenizers import Tokenizer, models
    pieces = sorted(vocabulary["pieces"].items(), key=lambda x: x[1][1])
    table = [("<unk>", 0.0)] + [(p, s) for p, (s, _) in pieces]
    return Tokenizer(models.Unigram(table, unk_id=0, byte_fallback=False)), [0] + [i for _, (_, i) in pieces]


def test_pieces_agree_with_the_tokenizer(spark, odd_texts):
    vocabulary = unigram.read_vocabulary()
    tokenizer, ids_of = make_tokenizer(vocabulary)
    pieces = vocabulary["pieces"]
    codes = by_id(piece_codes.encode_documents(documents(spark, odd_texts)))
    counts = by_id(token_counts.count_tokens(documents(spark, odd_texts)))
    covered_by = {c for p in pieces for c in p if len(p) == 1}
    for i, text in enumerate(odd_texts):
        assert counts[i].n_tokens == codes[i].n_pieces == len(codes[i].ids) // 4
        assert codes[i].restored == ("▁" not in (text or "")), i
        if text and set(text.replace(" ", "▁")) <= covered_by:
            expected = [ids_of[t] for t in tokenizer.encode("▁" + text.replace(" ", "▁")).ids]
            assert [int.from_bytes(codes[i].ids[k:k + 4], "little") for k in range(0, len(codes[i].ids), 4)] == expected


def test_split_texts_encode_as_whole_ones(spark, odd_texts):
    whole = by_id(piece_codes.encode_documents(documents(spark, odd_texts), giant=10**9))
    split = by_id(piece_codes.encode_documents(documents(spark, odd_texts), giant=40, chunk=33))
    assert {i: (r.ids, r.restored) for i, r in split.items()} == {i: (r.ids, r.restored) for i, r in whole.items()}


def test_packing_loses_and_pads_nothing(spark, odd_texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(documents(spark, odd_texts, partitions=1), window=256).collect()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in odd_texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = b"".join(i.to_bytes(4, "little") for i in ids[r.doc_id][r.start:r.start + r.length])
        assert r.ids_crc32 == zlib.crc32(part) and r.doc_tokens == len(ids[r.doc_id]) and r.length > 0
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for where, sizes in ((pieces, {i: len(x) for i, x in enumerate(ids)}), (sequences, None)):
        for key, parts in where.items():
            end = 0
            for start, length in sorted(parts):
                assert start == end
                end += length
            assert end == sizes[key] if sizes else end <= 256
    assert len(pieces) == len(odd_texts) and len(sequences) == -(-sum(map(len, ids)) // 256)


def test_packing_puts_related_texts_together():
    import numpy as np
    topics = [np.array([10 * t + i % 9 + 5 for i in range(60)], np.uint16) for t in (1, 2, 3) for _ in range(8)]
    order = [t * 8 + i for i in range(8) for t in range(3)]
    mixed = [topics[i] for i in order]
    together = defaultdict(set)
    for doc, _, _, sequence, _ in packing.pack(mixed, window=240):
        together[sequence].add(order[doc] // 8)
    assert sum(len(t) == 1 for t in together.values()) >= 4


def test_added_tokens_keep_their_ids(spark):
    """Invented texts that quote the end mark of a language model."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one  <|endoftext|>  two", "<|endoftext|><|endoftext|>\n", "the mark <|endoftext| > is not whole"]
    found = by_id(packing.pack_documents(documents(spark, texts)))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert (found[i].doc_tokens, found[i].ids_crc32) == (len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))


def test_related_texts_meet_from_all_partitions(spark):
    """Each of eight partitions holds one invented text on each of ten subjects."""
    names = ["copper", "violin", "glacier", "pepper", "harbour", "falcon", "marble", "engine", "orchid", "comet"]
    texts = [" ".join(f"the {name} and {name} of {'abcdefgh'[part]}{j % 7}" for j in range(30)) for part in range(8) for name in names]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 8), "doc_id long, text string")
    subjects = defaultdict(set)
    for r in packing.pack_documents(docs, window=512).collect():
        subjects[r.sequence_id].add(r.doc_id % 10)
    assert sum(len(s) for s in subjects.values()) <= 2 * len(subjects)


PAGES = [(1, "http://a.example/x", "<p>short</p>"), (2, None, None), (3, "https://b.example/ü?q=a b\r\nX: y", "é" * 70_000),
         (4, "http://c.example/", "z" * 1000), (9, "http://d.example/", "z" * 1000), (5, "no scheme", "z" * 999), (6, "x://y", "z" * 999),
         (7, "http://e.example/", "line\r\n\r\nWARC/1.1\r\n\r\n0\r\n\r\n" * 100), (None, "http://f.example/", "z" * 1000), (8, "", "")]


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    found = warc.archive_pages(pages, segment_bytes=5000).collect()
    assert len(found) == len(PAGES) and not any(r.problem for r in found)
    rows = {r.page_id: r for r in found}
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if html == "z" * 1000 and page_id != 9 else ("response", None))


def test_payloads_come_back_from_archives(spark, scratch):
    path = os.path.join(scratch, "archives")
    pages = spark.createDataFrame(PAGES[:4], "page_id long, url string, html string")
    warc.write_archives(pages, path, segment_bytes=3000)
    assert {r.page_id: r.payload for r in warc.read_archives(spark, path).collect()} == {p: h or "" for p, _, h in PAGES[:4]}


def test_archives_compressed_record_by_record(spark, scratch):
    """Invented pages, each a gzip member of its own."""
    path = os.path.join(scratch, "members.warc.gz")
    records = [r for i in range(5) for r in warc._records_of(i, "http://a.example/", f"page {i}", None, False, 10_000)]
    with open(path, "wb") as file:
        file.writelines(gzip.compress(r.replace(b"WARC-Payload-Digest: sha1:None\r\n", b"") + b"\r\n\r\n") for r in records)
    assert {r.page_id: r.payload for r in warc.read_archives(spark, path).collect()} == {i: f"page {i}" for i in range(5)}


@pytest.mark.parametrize("packed", [False, True])
def test_damaged_archives_give_their_whole_records(spark, scratch, packed):
    """Invented pages in archives that were cut off or overwritten on purpose."""
    folder = os.path.join(scratch, f"damaged-{packed}")
    os.makedirs(folder)
    pack = gzip.compress if packed else bytes
    records = [pack(r.replace(b"WARC-Payload-Digest: sha1:None\r\n", b"") + b"\r\n\r\n") for i in range(3)
               for r in warc._records_of(i, "http://a.example/", f"page {i}", None, False, 10_000)]
    whole = b"".join(records)
    for name, content in {"cut": whole[:-len(records[-1]) // 2], "noise": records[0] + b"\x00" * 50, "whole": whole, "empty": b""}.items():
        with open(os.path.join(folder, name + ".warc"), "wb") as file:
            file.write(content)
    rows = warc.read_archives(spark, folder).collect()
    assert Counter(r.payload for r in rows if r.problem is None) == {"page 0": 3, "page 1": 2, "page 2": 1}
    assert [r.problem for r in rows if r.page_id is None] == ["damaged archive"] * (1 if packed else 2)


def test_damaged_messages_are_reported():
    assert warc.unchunked(b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert warc.unchunked(warc.chunked(b"q" * 40_000)) == b"q" * 40_000
    with pytest.raises(ValueError):
        warc.unchunked(b"4\r\nabc\r\n0\r\n\r\n")
    assert warc._restored(1, "response", "00", b"HTTP/1.1 200 OK\r\n\r\nbody", None, True)["problem"] == "wrong digest"


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_url_verdicts(spark):
    """Invented pages; links lead from 5 to 6 to a blocked page, and from 8 to one that is allowed."""
    pages = [(1, "http://WWW.Example.com:80/en/x", ""), (2, "https://a.example.com/en/x?q", ""), (3, "http://example.com/fr", ""),
             (4, "http://x.net/es/1#top", ""), (5, "http://one.org/a", '<link href="http://two.org/b/" rel="canonical">'),
             (6, "https://two.org/b", '<META http-equiv=refresh content="0; url=//x.net/es/1">'), (7, "http://three.org/", None),
             (8, "http://four.org/c", '<link rel=canonical href=/d>'), (9, "http://four.org/d", '<link rel="canonical" href="http://www.example.com/en/y">'),
             (10, None, None), (11, "mailto:x@example.com", ""), (12, "http://example.com", ""), (13, "http://myexample.com/en/", ""), (13, "http://myexample.com/en/", "")]
    found = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(pages)
    assert rows[1] == ("www.example.com:80", "/en/x", None, "allow")
    assert rows[2] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert rows[3] == ("example.com", "/fr", "com/", "allow")
    assert rows[4] == ("x.net", "/es/1", "net/es/", "block")
    assert [rows[i][3] for i in (5, 6, 7, 8, 9)] == ["block", "block", "allow", "allow", "allow"]
    assert rows[10] == rows[11] == ("", "", None, "allow")
    assert rows[12][:3] == ("example.com", "", None) and rows[13][2] == "com/"


def test_languages_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").filter("lang is not null")
    learn, rest = docs.filter("doc_id % 4 != 2"), docs.filter("doc_id % 4 = 2")
    model = language.fit(*language.learning_sample(learn))
    found = by_id(language.label_documents(rest, model))
    truth = by_id(rest)
    assert sum(found[i].lang_pred == truth[i].lang for i in truth) >= 0.98 * len(truth)
    # A made-up text that changes its language: half of one document, then half of another.
    texts = {lang: next(t.text for t in truth.values() if t.lang == lang and 1500 < len(t.text) < 4000)[:1500] for lang in ("en", "de")}
    both = spark.createDataFrame([(1, texts["en"] + "\n" + texts["de"])], "doc_id long, text string")
    runs = language.label_documents(both, model).first().switches
    longest = sorted(runs, key=lambda r: -r.n_words)[:2]
    assert {r.lang for r in longest} == {"en", "de"} and sum(r.n_words for r in longest) > 0.9 * sum(r.n_words for r in runs)


def test_links_resolve_against_their_page(spark):
    page = "http://a.example/b/c/d?q=/x/y#f"
    links = {"g": "/b/c/g", "./g?y=1/../2": "/b/c/g?y=1/../2", "../g/": "/b/g/", "../../../g": "/g", "..": "/b/", ".": "/b/c/", "?id=3": "/b/c/d?id=3",
             "#s": "/b/c/d?q=/x/y#s", "/e/./f/../g": "/e/g", "g.html#s": "/b/c/g.html#s", ".g/..h": "/b/c/.g/..h"}
    whole = {link: "http://a.example" + path for link, path in links.items()} | {
        "//h.example/../k": "http://h.example/k", "ftp://h.example": "ftp://h.example", "mailto:x@a.example": None, "": None}
    rows = spark.createDataFrame([(page, link) for link in whole] + [("http://a.example", "g"), (None, "g")], "url string, link string")
    found = rows.select("url", "link", url_rules.resolved(F.col("link"), F.col("url")).alias("to")).collect()
    assert {r.link: r.to for r in found if r.url == page} == whole
    assert [r.to for r in found if r.url != page] == ["http://a.example/g", None]


def test_aliases_through_relative_links(spark):
    """Invented pages that lead to a blocked folder."""
    pages = [(1, "http://x.net/fr/a", '<link rel=canonical href="../es/1">'), (2, "http://x.net/es", '<meta http-equiv=refresh content="0; url=es/2">'),
             (3, "http://x.net/fr/b", '<link rel=canonical href="c">')]
    found = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow"}


def test_more_than_sixteen_languages():
    """Invented languages, each with words of its own."""
    names = [f"l{i:02}" for i in range(20)]
    texts = [" ".join(f"{chr(97 + i)}{chr(97 + (i * j) % 26)}{'aeiou'[j % 5]}" for j in range(40)) for i in range(20)]
    model = language.fit(texts * 2, names * 2)
    words = language.Evidence(language.pa.array(texts), model["lexicon"])
    best = words.scores(model).argmax(1).reshape(20, 40)
    assert all((row == i).mean() > 0.9 for i, row in enumerate(best))


def test_copies_do_not_thin_out_a_language(spark):
    texts = ["the same text again"] * 50_000 + [f"text number {i}" for i in range(20)]
    rows = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    assert len(language.learning_sample(rows)[0]) == 21


def test_languages_of_odd_rows(spark, odd_texts):
    model = language.fit(["the stone of the river\nand the moon"] * 3, ["en"] * 3)
    found = by_id(language.label_documents(documents(spark, odd_texts), model))
    for i, text in enumerate(odd_texts):
        assert found[i].lang_pred == ("en" if text and re.search(r"[^\W\d_]", text) else "und")
        assert 0 <= found[i].score <= 1
    assert {r.lang_pred for r in language.label_documents(documents(spark, odd_texts), None).collect()} == {"und"}


def test_empty_tables(spark):
    docs, pages = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "page_id long, url string, html string")
    assert language.learning_sample(docs) == ([], [])
    for result in (language.label_documents(docs, None), line_frequency.judge_documents(docs), warc.archive_pages(pages),
                   repeated_bytes.remove_repeats(docs), token_counts.count_tokens(docs), exact_dedup.find_copies(docs),
                   jaccard_join.similar_components(docs), piece_codes.encode_documents(docs), url_rules.judge_pages(pages, RULES),
                   packing.pack_documents(docs)):
        assert result.count() == 0
