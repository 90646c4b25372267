"""Token ids in grammar-compressed files (Re-Pair).

Documents are encoded in ascending ``doc_id`` order and cut into shards.  In each shard
frequent pairs of neighbouring ids are replaced by new symbols, again and again, as long as
that shortens it.  A shard stores the rules, the number of ids each symbol expands to and
the remaining symbols, so that any range of ids is read without expanding the rest.

A file row is one shard: ``part`` and ``shard`` give its place in the order, ``doc_ids`` and
``doc_tokens`` list its documents; ``rules`` (pairs), ``expansions`` (32 bits each) and
``symbols`` are little-endian, ``width`` bytes for a symbol.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.word_table import PlainLetters, WordTable, per_text, slices, spread

#: Rules made in one pass over a shard, the fewest uses of a rule, and the least share by which a pass must shorten.
RULES_A_PASS, LEAST_USES, LEAST_GAIN = 4096, 8, 0.02
_BUCKETS = 18
_END = b" "  # no word has a space

SHARDS = (
    "part int, shard int, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "first_rule int, width int, rules binary, expansions binary, symbols binary"
)


def compress(symbols: np.ndarray, first_rule: int, most_rules: int, uses: np.ndarray | None = None):
    """Rules (pairs of symbols, numbered from ``first_rule``), the symbols left and their uses.

    A pass counts all pairs by hash, gives a new symbol to the most frequent ones and
    replaces them from left to right.  ``uses`` tells how often each symbol occurs with the
    one after it; a pair with 0 uses is a border that no rule crosses.
    """
    symbols, rules = symbols.astype(np.uint32), np.empty((0, 2), np.uint32)
    while len(symbols) > 1 and len(rules) < most_rules:
        left, right = symbols[:-1], symbols[1:]
        bucket = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _BUCKETS)
        owner = np.zeros(1 << _BUCKETS, np.uint64)
        pair = left.astype(np.uint64) << np.uint64(32) | right
        owner[bucket] = pair  # pairs that share a bucket with the last one wait
        owned = owner[bucket] == pair
        if uses is None:
            counts = np.bincount(bucket[owned], minlength=1 << _BUCKETS)
        else:
            owned &= uses[:-1] > 0
            counts = np.bincount(bucket[owned], uses[:-1][owned], 1 << _BUCKETS)
        chosen = np.flatnonzero(counts >= LEAST_USES)
        room = min(RULES_A_PASS, most_rules - len(rules))
        if len(chosen) > room:
            chosen = chosen[np.argsort(-counts[chosen], kind="stable")[:room]]
        name = np.zeros(1 << _BUCKETS, np.uint32)
        name[chosen] = first_rule + len(rules) + np.arange(len(chosen), dtype=np.uint32)
        at = np.flatnonzero(owned & (name[bucket] > 0))
        if len(at) == 0:
            break
        # Of pairs that overlap in a row, every second one stays.
        run_start = np.concatenate([[True], np.diff(at) > 1])
        since = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
        at = at[since % 2 == 0]
        gain = len(at) / len(symbols)
        rules = np.concatenate([rules, np.stack([owner[chosen] >> np.uint64(32), owner[chosen] & np.uint64(2**32 - 1)], 1).astype(np.uint32)])
        symbols[at] = name[bucket[at]]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        if uses is not None:
            uses[at] = uses[at + 1]
            uses = uses[stay]
        symbols = symbols[stay]
        if gain < LEAST_GAIN:
            break
    return rules, symbols, uses


def compress_words(table: WordTable, numbers: np.ndarray, first_rule: int, most_rules: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules and symbols of a shard whose words have these numbers.

    Pairs inside words come first and are counted once for each distinct word, times its
    occurrences; then pairs over the whole shard.
    """
    occurs = np.bincount(numbers, minlength=len(table.lengths))
    present = np.flatnonzero(occurs)
    sizes = table.lengths[present]
    ids = spread(table.ids, table.starts, table.lengths, present)
    last = np.cumsum(sizes, dtype=np.int64)[sizes > 0] - 1
    uses = np.repeat(occurs[present], sizes)
    uses[last] = 0
    rules, symbols, uses = compress(ids, first_rule, most_rules // 2, uses)
    ends = np.flatnonzero(uses == 0) + 1
    lengths, starts = np.zeros(len(occurs), np.int32), np.zeros(len(occurs), np.int64)
    filled = present[sizes > 0]
    lengths[filled], starts[filled] = np.diff(np.concatenate([[0], ends])), np.concatenate([[0], ends[:-1]])
    stream = spread(symbols, starts, lengths, numbers)
    more, stream, _ = compress(stream, first_rule + len(rules), most_rules - len(rules))
    return np.concatenate([rules, more]), stream


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids that each rule stands for."""
    out: list[int] = []
    size = lambda s: 1 if s < first_rule else out[s - first_rule]
    for a, b in rules.tolist():
        out.append(size(a) + size(b))
    return np.array(out, "<u4")


class Shard:
    """Reads ids from a file row."""

    def __init__(self, row):
        kind = f"<u{row['width']}"
        self.first_rule = row["first_rule"]
        self.rules = np.frombuffer(row["rules"], kind).reshape(-1, 2).tolist()
        self.symbols = np.frombuffer(row["symbols"], kind)
        self.sizes = np.frombuffer(row["expansions"], "<u4")

    def all_ids(self) -> np.ndarray:
        """All ids as little-endian 32-bit numbers."""
        terminals = np.arange(self.first_rule, dtype="<u4")
        expanded: list[bytes] = []
        for a, b in self.rules:
            left = expanded[a - self.first_rule] if a >= self.first_rule else a.to_bytes(4, "little")
            expanded.append(left + (expanded[b - self.first_rule] if b >= self.first_rule else b.to_bytes(4, "little")))
        pool = np.concatenate([terminals, np.frombuffer(b"".join(expanded), "<u4")])
        lengths = np.concatenate([np.ones(self.first_rule, np.int32), self.sizes.astype(np.int32)])
        return spread(pool, np.cumsum(lengths, dtype=np.int64) - lengths, lengths, self.symbols)

    def read(self, start: int, stop: int) -> list[int]:
        """The ids from ``start`` to ``stop``; only rules that reach into the range are expanded."""
        wide = self.symbols >= self.first_rule
        lengths = np.ones(len(self.symbols), np.int64)
        lengths[wide] = self.sizes[self.symbols[wide].astype(np.int64) - self.first_rule]
        ends = np.cumsum(lengths)
        i = int(np.searchsorted(ends, start, "right"))
        at, out = int(ends[i] - lengths[i]) if i < len(ends) else stop, []
        todo = []
        while at < stop and (todo or i < len(self.symbols)):
            if not todo:
                todo.append(int(self.symbols[i]))
                i += 1
            s = todo.pop()
            size = 1 if s < self.first_rule else int(self.sizes[s - self.first_rule])
            if at + size <= start:
                at += size
            elif size == 1:
                out.append(s)
                at += 1
            else:
                a, b = self.rules[s - self.first_rule]
                todo += [b, a]
        return out


class _Encoder:
    """Encodes single words; runs of letters take a short cut through the tokenizer's model."""

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = t = Tokenizer.from_str(definition)
        self.size, self.model, self.end = max(t.get_vocab_size(), end_id + 1), t.model, [end_id]
        pieces = lambda x: [p for p, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(x))]
        self.plain = PlainLetters(pieces if t.normalizer and t.pre_tokenizer else lambda x: [])
        self._ids = functools.lru_cache(200_000)(self._ids)  # the same letters come with and without marks

    def _ids(self, piece: str) -> list[int]:
        return [t.id for t in self.model.tokenize(piece)]

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        out, rest, ids, plain = [], [], self._ids, self.plain.pieces
        for n, w in enumerate(words):
            pieces = plain(w.decode())
            if w == _END:
                out.append(self.end)
            elif pieces is None:
                out.append(None)
                rest.append(n)
            else:
                out.append(ids(pieces[0]) if len(pieces) == 1 else [i for p in pieces for i in ids(p)])
        found = self.tokenizer.encode_batch_fast([words[n].decode() for n in rest], add_special_tokens=False)
        for n, e in zip(rest, found, strict=True):
            out[n] = e.ids
        return out


@functools.cache
def _tokenizer(definition: str, end_id: int) -> tuple[WordTable, int]:
    encoder = _Encoder(definition, end_id)
    return WordTable(encoder, kept_words=1_300_000), encoder.size


def _shards(batches: Iterator[pa.RecordBatch], definition, end_id: int) -> Iterator[pa.RecordBatch]:
    table, first_rule = _tokenizer(definition.value, end_id)
    width = 2 if first_rule < 60_000 else 4
    most_rules = (1 << 16) - first_rule if width == 2 else 1 << 16
    schema = None
    for shard, part in enumerate(slices(batches)):
        texts = part.column(1).cast(pa.binary())
        numbers, n_words = table.number([[*(t.as_py() or b"").split(), _END] for t in texts])
        lengths = per_text(table.lengths[numbers], n_words)
        rules, symbols = compress_words(table, numbers, first_rule, most_rules)
        row = {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "shard": pa.array([shard], pa.int32()),
            "n_tokens": pa.array([int(lengths.sum())], pa.int64()),
            "doc_ids": pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
            "doc_tokens": pa.array([lengths], pa.list_(pa.int64())),
            "first_rule": pa.array([first_rule], pa.int32()),
            "width": pa.array([width], pa.int32()),
            "rules": pa.array([rules.astype(f"<u{width}").tobytes()], pa.binary()),
            "expansions": pa.array([expansion_lengths(rules, first_rule).tobytes()], pa.binary()),
            "symbols": pa.array([symbols.astype(f"<u{width}").tobytes()], pa.binary()),
        }
        schema = schema or pa.schema([(k, v.type) for k, v in row.items()])
        yield pa.RecordBatch.from_arrays(list(row.values()), schema=schema)


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int) -> None:
    """Encode all texts in ascending ``doc_id`` order, each closed by ``end_id``, and write the shards.

    ``tokenizer_json`` is the definition that ``tokenizers`` reads, whose pieces must not
    cross ASCII white space.  A NULL text counts as empty; NULL ids come first; repeated
    rows are written again.  An empty table gives a table without shards.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_h"))
    ordered = rows.repartitionByRange("doc_id", "_h").sortWithinPartitions("doc_id", "_h").select("doc_id", "text")
    ordered.mapInArrow(functools.partial(_shards, definition=definition, end_id=end_id), SHARDS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = Shard(row).all_ids()
            ends = np.cumsum(np.array(row["doc_tokens"], np.int64)).tolist()
            starts = [0, *ends[:-1]]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            columns = [
                pa.array(row["doc_ids"], pa.int64()),
                pa.array([row["before"] + a for a in starts], pa.int64()),
                pa.array(row["doc_tokens"], pa.int64()),
                pa.array(sums, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.  Shard sizes are summed within
    each part, and the parts' totals, one row per writing task, give where a part starts.
    """
    files = spark.read.schema(SHARDS).parquet(path)
    sizes = files.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_part"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.join(parts, "part").select(
        "part", "shard", (F.col("_part") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("before")
    )
    return files.join(begins, ["part", "shard"]).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
