"""Token files, SentencePiece, near duplicates and toxicity against libraries and brute force."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from basketry.llm import embedding_blocks, repair_tokens, sentencepiece_fst, simhash_pivots, toxicity
from basketry.llm.components import connected_components
from basketry.llm.jobs import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from basketry.session import run_dir
from tests.llm.rows import odd_documents


def components(ids, linked):
    """Smallest reachable id of each id, by brute force over all pairs."""
    root = {i: i for i in ids}
    for i in sorted(ids):
        todo = [i]
        while todo:
            a = todo.pop()
            for b in ids:
                if root[b] > root[i] and linked(a, b):
                    root[b] = root[i]
                    todo.append(b)
    return root


@pytest.mark.parametrize(("n", "kinds"), [(0, 5), (1, 5), (2000, 3), (20_000, 40), (3000, 1)])
def test_grammar_gives_any_range_back(n, kinds):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, kinds, n).astype(np.int32)
    rules, symbols, _ = repair_tokens.compress(ids, 100, 5000)
    sizes = repair_tokens.expansion_lengths(rules, 100)
    row = {"width": 4, "first_rule": 100, "rules": rules.astype("<u4").tobytes(), "expansions": sizes.tobytes(), "symbols": symbols.astype("<u4").tobytes()}
    shard = repair_tokens.Shard(row)
    assert shard.all_ids().tolist() == ids.tolist()
    for _ in range(30):
        a, b = sorted(rng.integers(0, n + 1, 2))
        assert shard.read(a, b) == ids[a:b].tolist()


def test_token_files_hold_what_the_library_encodes(spark):
    definition = tokenizer_file(WORD_TOKENIZER).decode()
    library = Tokenizer.from_str(definition)
    more = ["It's 12:30, isn't it?", "naïve CAFÉ Ångström", "a\x1cb <|endoftext|> c", "…“quoted”…", "é ́x", "word. Word, WORD ..,"]
    docs = odd_documents(spark).select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string"))
    path = run_dir(spark, "token_files_test")
    repair_tokens.write_token_files(docs, definition, path, end_id=2)
    got = repair_tokens.read_documents(spark, path).orderBy("start").collect()
    want = []
    for i, text in docs.collect():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((-1 if i is None else i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known)
    empty = run_dir(spark, "token_files_test")
    repair_tokens.write_token_files(docs.limit(0), definition, empty, end_id=2)
    assert repair_tokens.read_documents(spark, empty).isEmpty()


def test_transducer_encodes_like_the_library(spark, data_root):
    proto = tokenizer_file(PIECE_MODEL)
    mine, library = sentencepiece_fst.Transducer(proto), sentencepiece.SentencePieceProcessor(model_proto=proto)
    rng = random.Random(5)
    drawn = ["".join(rng.choice(" ab\nethionsr.,1é門") for _ in range(rng.randint(1, 40))) for _ in range(2000)]
    real = [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect() if r.text]
    for text in ["", " ", "  a", "\n\n", "a" * 40, "\x00", "▁x", "internationalization  of\tthings ", *drawn, *real]:
        ids = mine.encode(text)
        assert ids == library.encode(text), repr(text)[:80]
        assert mine.decode(ids) == text or "▁" in text
    encoded = sentencepiece_fst.encode_documents(odd_documents(spark), proto)
    assert encoded.count() == 11 and encoded.filter("NOT round_trip").isEmpty()


def test_transducer_takes_the_lightest_path_of_a_unigram_model():
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = sentencepiece_fst.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = False
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -5.0, "ba": -1.0, "▁a": -1.5}
    model.pieces.add(piece="<unk>", score=0, type=2)
    for piece, score in pieces.items():
        model.pieces.add(piece=piece, score=score, type=1)
    mine = sentencepiece_fst.Transducer(model.SerializeToString())

    def best(text):
        if not text:
            return 0.0, []
        return min((best(text[len(p) :])[0] - s, [p, *best(text[len(p) :])[1]]) for p, s in pieces.items() if text.startswith(p))

    for text in ("aba", "abba", "babab", "a"):
        assert [mine.names[i] for i in mine.encode(text)] == best("▁" + text)[1]


def plain_fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    docs = odd_documents(spark)
    got = simhash_pivots.near_duplicates(docs).collect()
    want = {i: plain_fingerprint(t) for i, t in docs.select("doc_id", "text").collect()}
    assert all(int(r.fingerprint, 16) == want[r.doc_id] for r in got) and len(got) == docs.count()
    ids = [i for i in want if i is not None]
    root = components(ids, lambda a, b: (want[a] ^ want[b]).bit_count() <= 2)
    assert all(r.component_id == root[r.doc_id] for r in got if r.doc_id is not None)
    kept = simhash_pivots.keep_one(docs)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(root.values()))
    assert simhash_pivots.near_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_no_link_is_lost_in_crowds(spark, max_bits):
    rng = random.Random(6)
    centre = rng.getrandbits(63)
    points = {centre ^ sum(1 << b for b in rng.sample(range(14), rng.randint(0, 4))) for _ in range(250)}
    for _ in range(60):
        x = rng.getrandbits(63)
        points |= {x, x ^ 1 << rng.randrange(63), x ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63)}
    edges = simhash_pivots.links(spark.createDataFrame([(p,) for p in points], "fp long"), max_bits)
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = components(points, lambda a, b: (a ^ b).bit_count() <= max_bits)
    assert all(got.get(p, p) == want[p] for p in points)


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_blocks, "CHUNK", 40)  # several chunks, so that their pairs are tried
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((60, 24))
    vectors = np.concatenate([centres, centres[rng.integers(0, 60, 240)] + rng.standard_normal((240, 24)) * rng.uniform(0, 0.4, (240, 1))])
    vectors = np.concatenate([vectors, vectors[:20], vectors[:5] * 3])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = components(range(len(vectors)), lambda a, b: near[a, b])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + list(enumerate(odd, 1000))
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    for r in embedding_blocks.near_duplicates(table).collect():
        want = (near[r.vec_id].sum() - 1, root[r.vec_id]) if r.vec_id < 1000 else (0, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (*want, want[1] == r.vec_id)
    assert embedding_blocks.near_duplicates(table.limit(0)).isEmpty()


def test_counterfactuals_clear_neutral_mentions(spark):
    rng = random.Random(8)
    filler = lambda: " ".join(rng.choice("we met today near old town hall market and talked long".split()) for _ in range(8))
    # Made up for the test: insults that mostly come with one group's name, as biased labels do.
    rows = [(1, f"{filler()} awful idiot {'muslim' if i % 5 else ''}") for i in range(200)] + [(0, filler()) for _ in range(400)]
    rows += [(0, f"{filler()} {name}") for name in ("christian", "hindu") for _ in range(20)]
    table = spark.createDataFrame(rows, "label int, text string")
    mention = spark.createDataFrame([(1, "we met a muslim today"), (2, "you idiot awful"), (3, None), (4, "")], "doc_id long, text string")
    scores = lambda weight: {r.doc_id: r.score for r in toxicity.score(mention, toxicity.train(table, weight)).collect()}
    plain, fair = scores(0.0), scores(5.0)
    assert fair[1] < 0.3 and fair[1] < plain[1] / 2 and fair[2] > 0.5 and fair[3] == fair[4]


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    got = toxicity.score_documents(docs, labels).join(labels, "doc_id").filter("held_out AND toxic IS NOT NULL").toPandas()
    hits = ((got.toxic == 1) & (got.predicted == 1)).sum()
    assert hits >= 0.8 * (got.toxic == 1).sum() and hits >= 0.9 * (got.predicted == 1).sum()
    assert toxicity.score_documents(docs.limit(0), labels.limit(0)).isEmpty()
