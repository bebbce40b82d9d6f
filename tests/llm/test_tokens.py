"""Encoding, counting and packing must agree with the vocabularies' own libraries."""

import hashlib
import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unicodedata import category

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signalbook.llm.packing import NeighbourIndex, UnitEncoder, bins, content_keys, corpus_counts, encoder, packed, unit_tokens
from signalbook.llm.piece_encoding import codec, encoded
from signalbook.llm.pretokens import distinct_units, unit_edges
from signalbook.llm.token_counts import TokenCounter, counter, token_counts
from signalbook.llm.words import hashed_words, joined

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BYTES, PIECES = FOLDER / "byte_bpe_50k.json", FOLDER / "piece_bpe_32k.model"
ODD = [None, "", " ", "  a  b ", "\ta\r\n\n b", "it's 'sand !'s're  's\n's", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "<s> </s> <unk> <0x41>",
       "▁x y▁", "日本語 🎉🎉 é́ ﬁ", "\x00\x85 x", "e" * 4000, " " * 300, "the the the", "the the the"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(BYTES))


@pytest.fixture(scope="module")
def pieces():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=str(PIECES))


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD)], "doc_id long, text string, n_tokens string").repartition(3)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abelrthsvm 's\n\t1²é-_<|>▁😀日"), max_size=60))
def test_any_text_matches_the_libraries(text):
    import sentencepiece

    pieces = test_any_text_matches_the_libraries.__dict__.setdefault("pieces", sentencepiece.SentencePieceProcessor(model_file=str(PIECES)))
    library = test_any_text_matches_the_libraries.__dict__.setdefault("library", Tokenizer.from_file(str(BYTES)))
    tool = codec(PIECES.read_bytes())
    assert tool.encode(text) == pieces.encode(text)
    assert tool.decode(tool.encode(text)) == pieces.decode(pieces.encode(text))
    assert counter(BYTES.read_text()).count([text])[0] == len(library.encode(text, add_special_tokens=False).ids)


def test_every_character_is_split_as_the_library_splits_it(library):
    texts = [f" a{chr(c)}b1{chr(c)}2 {chr(c)}!{chr(c)}" for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    assert counter(BYTES.read_text()).count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_token_pairs_fit_as_merging_their_bytes_tells():
    tool, rng = counter(BYTES.read_text()), random.Random(7)
    assert tool.fits.__wrapped__ == tool._unmerge
    pairs = [(rng.randrange(most), rng.randrange(most)) for most in (300, 2000, len(tool.tokens)) for _ in range(3000)]
    pairs += [(k, k) for k in range(3000)]
    told = [tool._unmerge(*pair) for pair in pairs]
    assert told == [tool._merge(*pair) for pair in pairs] and {*told} == {True, False}


def test_vocabulary_with_merges_out_of_order():
    spec = json.loads(BYTES.read_text())
    merges = [("ab", "c"), ("a", "b"), ("c", "a"), ("b", "b"), ("bb", "a")]
    letters = [t for t in spec["model"]["vocab"] if len(t) == 1]
    spec["model"] |= {"merges": [" ".join(m) for m in merges], "vocab": {t: k for k, t in enumerate([*letters, *map("".join, merges)])}}
    spec["added_tokens"], spec["post_processor"] = [], None
    tool, library, rng = TokenCounter(json.dumps(spec)), Tokenizer.from_str(json.dumps(spec)), random.Random(3)
    assert tool.fits.__wrapped__ == tool._merge
    texts = ["".join(rng.choices("abc", k=12)) for _ in range(500)]
    assert tool.count(texts).tolist() == [len(library.encode(t).ids) for t in texts]


def test_encoded_rows(odd_docs, pieces):
    rows = encoded(odd_docs, str(PIECES), with_ids=True).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD)))
    for r in rows:
        ids = pieces.encode(ODD[r.doc_id] or "")
        assert (r.ids, r.n_tokens) == (ids, len(ids))
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(pieces.decode(ids).encode()).hexdigest()


def test_counted_rows(odd_docs, library):
    for r in token_counts(odd_docs, str(BYTES), limit=100).collect():
        text = ODD[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(r) == (r.doc_id, len(text.encode()), n, n > 100)


def check_pieces(rows, texts, library, window):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for doc, text in texts.items():
        ids, at = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for r in sorted(by_doc[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length]) and r.ids == ids[at : at + r.length].tolist()
            at += r.length
        assert at == len(ids)
    for sequence in by_sequence.values():
        at = 0
        for r in sorted(sequence, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window and at & (at - 1) == 0  # full, or a smaller power of two: never padded


def test_packed_rows(odd_docs, library):
    check_pieces(packed(odd_docs, str(BYTES), window=64, with_ids=True).collect(), dict(enumerate(ODD)), library, 64)


def test_neighbours_share_a_window(spark):
    rng = random.Random(5)
    topics = [[f"{a}{b}" for b in "klmnop"] for a in ("qa", "we", "zu", "xi", "lo", "ty", "ub", "og", "ce", "vi", "ma", "du", "ri", "fe", "ho", "ju")]
    texts = [" ".join(rng.choices(topics[k % 16], k=25)) for k in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    rows = packed(docs, str(BYTES), window=256).collect()
    together = defaultdict(set)
    for r in rows:
        together[r.sequence_id].add(r.doc_id % 16)
    assert sum(len(t) for t in together.values()) < 2.4 * len(together)  # packed in order, a window would hold four topics or more


def test_neighbours_are_ranked_by_bm25(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 90}" for _ in range(rng.randrange(60))) for _ in range(70)] + [None, "", "w1 w1"]
    counts = corpus_counts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    lists = [(t or "").split() for t in texts]
    held = Counter(w for words in lists for w in set(words))
    mean = sum(map(len, lists)) / len(lists)
    assert (counts.documents, counts.words, counts.chars) == (len(texts), sum(map(len, lists)), sum(len(t or "") for t in texts))
    assert sorted(counts.holders[counts.holders > 0]) == sorted(held.values())

    words, begins = hashed_words(texts)
    index = NeighbourIndex(words, np.diff(begins), counts.weights(), mean)
    for seed, own in enumerate(lists):
        plain = [sum(np.log1p((len(texts) - held[w] + 0.5) / (held[w] + 0.5)) * other.count(w) * 2.2 / (other.count(w) + 1.2 * (0.25 + 0.75 * len(other) / mean))
                     for w in set(own) if held[w] > 1) for other in lists]
        assert np.allclose(index.rate(seed), plain, rtol=1e-5)


def test_large_families_are_dealt_into_several_groups():
    words, begins = hashed_words(["same words here"] * 1000 + ["one of a kind", "kind of one", "", None])
    holders = np.bincount(bins(words), minlength=1 << 20)
    groups, _ = content_keys(words, begins, np.arange(1004), holders, 100)
    sizes = Counter(groups[:1000].tolist())
    assert len(sizes) > 8 and max(sizes.values()) < 150
    assert groups[1000] == groups[1001] and groups[1002] != groups[1003]


def test_empty_table_and_window(spark, odd_docs):
    none = odd_docs.limit(0)
    assert packed(none, str(BYTES)).count() == token_counts(none, str(BYTES)).count() == encoded(none, str(PIECES)).count() == 0
    with pytest.raises(ValueError):
        packed(none, str(BYTES), window=100)


@pytest.mark.parametrize("ordered", [True, False])
def test_units_match_the_library_in_any_order_of_ids(library, ordered):
    spec = json.loads(BYTES.read_text())
    if not ordered:  # two letters' ids change places with those of two merges
        ids = spec["model"]["vocab"]
        for a, b in (("a", "Ġthe"), ("b", "Ġand")):
            ids[a], ids[b] = ids[b], ids[a]
    vocabulary = json.dumps(spec)
    tokens_of, own = unit_tokens(spec, vocabulary), Tokenizer.from_str(vocabulary)
    rng = random.Random(3)
    units = [" " * rng.randrange(2) + "".join(rng.choices(letters, k=rng.randrange(1, 14))) for letters in ("etaoinshrdlu", "ABCabcxyz", "0123456789", "日本語éñü", "#*-=_.,;:!?") for _ in range(2000)]
    assert [tokens_of(u) for u in units] == [e.ids for e in own.encode_batch(units, add_special_tokens=False)]


def test_encoder_forgets_without_harm(library, monkeypatch):
    monkeypatch.setattr("signalbook.llm.packing.KEPT_UNITS", 2)
    tool = encoder(BYTES.read_text())
    for _ in range(3):
        assert [t.tolist() for t in tool.encode(["one two three", "", None], 7)] == [library.encode("one two three").ids + [7], [7], [7]]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(st.sampled_from("aelrstvmd''' \n\t1²é-_\x85　 😀日"), max_size=20), min_size=1, max_size=5))
def test_edges_of_bytes_are_those_of_units(texts):
    units, which, begins = distinct_units(texts)
    data, at, text = joined(texts)
    edges = unit_edges(text, at[1:] - 1)
    found = [text[a:b].decode() for a, b in zip(edges, [*edges[1:], len(data)])]
    assert found == [u for a, b in zip(begins, begins[1:]) for u in [*(units[k] for k in which[a:b]), "\n"]]


def test_encoder_matches_the_library(library):
    rng = random.Random(4)
    chars = [chr(c) for c in range(0x3100) if category(chr(c)) != "Cn"]  # the libraries disagree on characters that Unicode assigned lately
    texts = [f" a{c}b1{c}2 {c}!{c} {c}'s" for c in chars] + [t or "" for t in ODD]
    texts += ["".join(rng.choices(["<|endoftext|>", "'", "s", "re", " ", "\n", "x", "'ll", "é", "　", "!"], k=12)) for _ in range(5000)]
    tool = encoder(BYTES.read_text())
    for _ in range(2):  # the second time all units are known
        assert [t.tolist() for t in tool.encode(texts, 1)] == [[*e.ids, 1] for e in library.encode_batch(texts, add_special_tokens=False)]


def test_encoder_remembers_the_units_of_a_large_vocabulary():
    tool, asked = UnitEncoder(BYTES.read_text()), []
    tool.tokens_of = lambda unit: asked.append(unit) or [len(unit)]
    texts = ["".join(f" {chr(0x4E00 + k)}{chr(0x4E00 + n)}" for n in range(4000)) for k in range(100)]
    for text in texts:
        tool.encode([text], 1)
    assert len(asked) >= 400_000
    asked.clear()
    for text in texts:
        tool.encode([text], 1)
    assert len(asked) < 120_000  # units that share a slot take turns
