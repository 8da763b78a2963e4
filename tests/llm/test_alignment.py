"""Token alignment against plain loops over byte ranges."""

import os
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from formcast.llm import alignment, reports

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

# Made-up texts: other alphabets, byte pieces, a mark that a tokenizer changes, special tokens, repeats.
TEXTS = [
    "One two three.", "", None, " ", "x  y\n\n z <|endoftext|> <s>", "é漢字🙂 naïve\tcafé\x00", "a ▁ b", "word " * 500,
    *[f"unaligned tokenizations of sample {i} " * (i % 7) for i in range(40)], "One two three.",
]


def expected(texts):
    """Per text its token ids, groups and links, by comparing every token's byte range."""
    a_side, b_side = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_side.encode_special_tokens = True
    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_side.encode(" " + (text or ""), add_special_tokens=False)
        letters = alignment.ByteTokenizer(open(PATHS[0], encoding="utf-8").read()).token_bytes if not out else letters
        a = [(i, letters[i]) for i in a.ids]
        b = []
        for i in b_side.encode(text or ""):
            piece = b_side.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            out.append(([], [], [], []))
            continue
        ranges = []
        for side in (a, b):
            at, found = 0, []
            for i, token in side:
                found.append((i, at, at + len(token)))
                at += len(token)
            ranges.append(found)
        links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
        ends = sorted({e for _, _, e in ranges[0]} & {f for _, _, f in ranges[1]})
        groups = [tuple([i for i, _, e in side if low < e <= high] for side in ranges) for low, high in zip([0, *ends], ends)]
        out.append(([i for i, _ in a], [i for i, _ in b], groups, links))
    return out


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_alignment_equals_comparing_all_ranges(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    found = {r.doc_id: r for r in alignment.align_tokens(docs, *PATHS).collect()}
    for i, (a, b, groups, links) in enumerate(expected(TEXTS)):
        assert (found[i].n_a, found[i].n_b) == (len(a), len(b))
        assert found[i].groups == written(groups) and found[i].n_groups == len(groups)
        assert {(k.a, k.b): k.times for k in found[i].links} == Counter(links) and found[i].n_links == len(links)


def test_weights_do_not_depend_on_which_pairs_are_broadcast(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    aligned = alignment.align_tokens(docs, *PATHS).cache()
    counts = alignment.count_links(aligned).cache()
    truth = expected(TEXTS)
    n = Counter(link for *_, links in truth for link in links)
    most = Counter()
    for (_, b), times in n.items():
        most[b] = max(most[b], times)
    want = {i: (sum(n[k] == most[k[1]] for k in links), sum(n[k] for k in links)) for i, (*_, links) in enumerate(truth) if links}
    for common in (1, 50, alignment.COMMON_KEYS):
        assert {r.doc_id: (r.n_best, r.count_sum) for r in alignment.weigh_links(aligned, counts, common).collect()} == want


def test_report_digests_the_groups(spark, odd_store):
    rows = {r.doc_id: r for r in reports.document_alignments(spark, odd_store).collect()}
    docs = spark.read.parquet(f"{odd_store}/documents.parquet").collect()
    assert len(rows) == len({d.doc_id for d in docs})
    docs = sorted(docs, key=lambda d: len(d.text or ""))[:60]
    for doc, (a, b, groups, links) in zip(docs, expected([d.text for d in docs])):
        row = rows[doc.doc_id]
        assert row.groups_sha256 == (sha256(written(groups).encode()).hexdigest() if a else "")
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_tokens(docs, *PATHS)
    assert aligned.count() == 0 and alignment.weigh_links(aligned, alignment.count_links(aligned)).count() == 0
