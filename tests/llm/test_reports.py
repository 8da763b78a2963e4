"""The reports over whole tables against plain Python, on the small store with nulls and repeated rows."""

import os
import re
from array import array
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from formcast.llm import reports

BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITAL = re.compile("[A-Z]")
SECRETS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def lowered(text):
    return CAPITAL.sub(lambda m: m[0].lower(), text or "")


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_store):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd_store}/documents.parquet").select("doc_id", "text").collect()}


def by_document(report, texts):
    rows = report.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


def test_benchmark_contamination(spark, odd_store, texts):
    passages = defaultdict(set)
    for item in spark.read.parquet(f"{odd_store}/benchmark.parquet").collect():
        words = BENCHMARK_WORD.findall(lowered(item.text))
        for i in range(max(len(words) - 10, 0) + 1 if words else 0):
            passages[tuple(words[i : i + 10])].add(str(item.item_id))
    lengths = {len(p) for p in passages}
    for doc_id, row in by_document(reports.benchmark_contamination(spark, odd_store), texts).items():
        words, hit, items = BENCHMARK_WORD.findall(lowered(texts[doc_id])), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := passages.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert row.items_sha256 == digest(sorted(items))


def test_document_shards(spark, odd_store, texts):
    slots = defaultdict(list)
    for doc_id, row in by_document(reports.document_shards(spark, odd_store), texts).items():
        content = (texts[doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(content) + 8, crc32(content), "key")
        assert row.grown_shard in (row.shard, reports.SHARDS)
        slots[row.shard].append(row.slot)
    assert set(slots) <= set(range(reports.SHARDS))
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_packed_pieces(spark, odd_store, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in reports.packed_pieces(spark, odd_store).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            part = array("I", ids[at : at + row.length])
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), crc32(part.tobytes()))
            at += row.length
        assert at == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024


def test_document_quality(spark, odd_store, texts):
    for doc_id, row in by_document(reports.document_quality(spark, odd_store), texts).items():
        text = texts[doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_document_secrets(spark, odd_store, texts):
    for doc_id, row in by_document(reports.document_secrets(spark, odd_store), texts).items():
        spans = sorted(
            (m.start(), kind, f"{name}:{m.start()}:{m.end()}")
            for kind, (name, pattern, group, least) in enumerate(SECRETS)
            for m in pattern.finditer(texts[doc_id] or "") if len(m[group]) >= least
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == kind for s in spans) for kind in range(3))
        assert row.base_sha256 == digest([s[2] for s in spans])
        assert {s[2] for s in spans} <= set(row.spans.split(","))


def test_document_components(spark, odd_store, texts):
    shingles, holders = {}, defaultdict(list)
    component = {doc_id: doc_id for doc_id in texts}
    for doc_id in sorted(texts):
        words = WORD.findall(lowered(texts[doc_id]))
        own = shingles[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        for other, shared in Counter(o for s in own for o in holders[s]).items():
            if 100 * shared >= 85 * (len(own) + len(shingles[other]) - shared):
                joined = {component[doc_id], component[other]}
                component = {d: min(joined) if c in joined else c for d, c in component.items()}
        for s in own:
            holders[s].append(doc_id)
    for doc_id, row in by_document(reports.document_components(spark, odd_store), texts).items():
        assert (row.n_shingles, row.component_id) == (len(shingles[doc_id]), component[doc_id])


def test_learned_reports_mark_held_out_documents(spark, odd_store, texts):
    languages = by_document(reports.document_languages(spark, odd_store), texts)
    toxicity = by_document(reports.document_toxicity(spark, odd_store), texts)
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{odd_store}/documents.parquet").select("doc_id", "lang").collect()}
    for doc_id, text in texts.items():
        held_out = crc32(str(doc_id).encode()) % 5 == 0
        assert languages[doc_id].held_out == toxicity[doc_id].held_out == held_out
        assert 0 <= languages[doc_id].score <= 1 and 0 <= toxicity[doc_id].score <= 1
        assert toxicity[doc_id].predicted == int(toxicity[doc_id].score >= 0.5)
        assert (languages[doc_id].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    judged = [languages[d].lang_pred == known[d] for d in texts if languages[d].held_out and known[d] and languages[d].lang_pred != "und"]
    assert sum(judged) >= 0.95 * len(judged)


def test_page_texts(spark, odd_store):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{odd_store}/pages.parquet").select("page_id", "url").collect()}
    rows = reports.page_texts(spark, odd_store).collect()
    assert {r.page_id: r.url for r in rows} == pages
    assert all(r.n_chars == len(r.text) and r.text == r.text.strip() for r in rows)
    assert not any(re.search(r"[^\S\n]{2}|\n{3}", r.text) for r in rows)
