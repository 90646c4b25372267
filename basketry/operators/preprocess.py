"""Preprocessing recipes: imputation, scaling and category encodings.

A recipe is fitted on training rows with one or two aggregate jobs; what
comes back to the driver is only statistics (medians, means, scales, modes)
and the sorted category vocabularies, whose size is bounded by the category
columns (weekday, hour, aisle, department), not by the row count.  Applying
a recipe is plain column arithmetic plus ``array_to_vector``, so it stays
inside whole-stage code generation.

Recipes (numeric block first, then categorical):

* ``sparse_a``: numeric NULL -> 0, divided by the population std (no
  centring); categories filled with the mode and one-hot encoded.
* ``sparse_b``: numeric NULL -> median, centred and scaled; mode, one-hot.
* ``dense``: numeric as ``sparse_b``; categories as their 0-based index in
  the sorted vocabulary (-1 when unseen), unscaled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)

RECIPES = {
    "sparse_a": dict(num_fill="zero", center=False, encoding="onehot"),
    "sparse_b": dict(num_fill="median", center=True, encoding="onehot"),
    "plain": dict(num_fill="median", center=True, encoding="onehot"),
    "dense": dict(num_fill="median", center=True, encoding="ordinal"),
}


def column_roles(df: DataFrame, target: str, force_categorical=()) -> list[tuple[str, str]]:
    """(column, role) by type: the target, strings and forced columns categorical, else numeric."""
    out = []
    for f in df.schema.fields:
        if f.name == target:
            role = "target"
        elif f.name in force_categorical or isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "numeric"
        out.append((f.name, role))
    return out


def numeric_medians(df: DataFrame, cols: list[str], approx: bool = False) -> dict[str, float | None]:
    """Medians (mean of the two middle values) of non-null values, exact unless ``approx``.

    A first pass brackets each median between two approximate quantiles; the second counts
    what lies below and gathers only the values strictly inside, a few in ten thousand.
    """
    if not cols:
        return {}
    x = {c: F.col(c).cast("double") for c in cols}
    probs = [0.5] if approx else [0.4999, 0.5001]
    first = df.agg(*[F.percentile_approx(x[c], probs, 100_000) for c in cols], *[F.count(x[c]) for c in cols]).first()
    quantiles, counts = dict(zip(cols, first[: len(cols)])), dict(zip(cols, first[len(cols) :]))
    out = {c: (q[0] if q else None) for c, q in quantiles.items()}
    open_ = [c for c in cols if counts[c] and quantiles[c][0] != quantiles[c][-1]]
    if not open_:
        return out
    parts = []
    for c in open_:
        low, high = quantiles[c]
        inside = F.when((x[c] > low) & (x[c] < high), x[c])
        parts.append(F.struct(F.count_if(x[c] < low), F.count_if(x[c] == low), F.sort_array(F.collect_list(inside))))
    for c, (below, ties, inside) in zip(open_, df.agg(*parts).first()):
        low, high = quantiles[c]

        def at(rank: int) -> float:
            i = rank - below - ties
            return low if i < 0 else inside[i] if i < len(inside) else high

        out[c] = (at((counts[c] - 1) // 2) + at(counts[c] // 2)) / 2
    return out


def category_modes(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    """Most frequent non-null value (smallest on a tie) and its count."""
    out = {}
    for c in cols:
        r = (
            df.filter(F.col(c).isNotNull())
            .groupBy(c)
            .count()
            .orderBy(F.desc("count"), F.asc(c))
            .limit(1)
            .collect()
        )
        out[c] = (r[0][c], int(r[0]["count"])) if r else (None, 0)
    return out


@dataclass
class Recipe:
    """A fitted recipe: statistics and vocabularies learned from training rows."""

    num_cols: list[str]
    cat_cols: list[str]
    num_fill: str
    center: bool
    encoding: str
    fill: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    scales: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    vocab: dict = field(default_factory=dict)

    # -- fitting -----------------------------------------------------------

    @classmethod
    def fit(cls, df: DataFrame, num_cols, cat_cols, kind: str = "dense", approx_median: bool = False) -> "Recipe":
        spec = RECIPES[kind]
        r = cls(list(num_cols), list(cat_cols), spec["num_fill"], spec["center"], spec["encoding"])
        if r.num_fill == "median":
            med = numeric_medians(df, r.num_cols, approx_median)
            r.fill = {c: (0.0 if v is None else v) for c, v in med.items()}
        else:
            r.fill = {c: 0.0 for c in r.num_cols}
        r.modes = {c: m for c, (m, _) in category_modes(df, r.cat_cols).items()}
        filled = df.select(*[r._num_filled(c).alias(c) for c in r.num_cols], *[r._cat_filled(c).alias(c) for c in r.cat_cols])
        aggs = []
        for c in r.num_cols:
            aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
        for c in r.cat_cols:
            aggs.append(F.array_sort(F.collect_set(c)).alias(f"{c}__v"))
        row = filled.agg(*aggs).first() if aggs else None
        for c in r.num_cols:
            m, s = row[f"{c}__m"], row[f"{c}__s"]
            r.means[c] = 0.0 if m is None else float(m)
            r.scales[c] = 1.0 if (s is None or s == 0) else float(s)
        for c in r.cat_cols:
            r.vocab[c] = list(row[f"{c}__v"] or [])
        return r

    # -- expressions -------------------------------------------------------

    def _num_filled(self, c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(float(self.fill.get(c, 0.0))))

    def _cat_filled(self, c: str) -> Column:
        mode = self.modes.get(c)
        return F.col(c) if mode is None else F.coalesce(F.col(c), F.lit(mode))

    def numeric_exprs(self) -> list[Column]:
        out = []
        for c in self.num_cols:
            x = self._num_filled(c)
            if self.center:
                x = x - F.lit(self.means[c])
            out.append(x / F.lit(self.scales[c]))
        return out

    def _place(self, c: str) -> Column:
        """1-based place of the category in the sorted vocabulary; 0 when unseen or NULL."""
        kind = vocab_type(self.vocab[c])
        vocab = F.array(*[F.lit(v).cast(kind) for v in self.vocab[c]]) if self.vocab[c] else F.array().cast(f"array<{kind}>")
        return F.coalesce(F.array_position(vocab, self._cat_filled(c).cast(kind)), F.lit(0)).cast("int")

    def ordinal_code(self, c: str) -> Column:
        return (self._place(c) - 1).cast("double")

    def one_hot(self, c: str) -> Column:
        """An array with 1 at the category's place in the vocabulary, else 0; the category is looked up once."""
        at, n = self._place(c), len(self.vocab[c])
        zeros = lambda times: F.array_repeat(F.lit(0.0), times)
        return F.when(at > 0, F.concat(zeros(at - 1), F.array(F.lit(1.0)), zeros(n - at))).otherwise(zeros(F.lit(n)))

    def onehot_exprs(self, c: str) -> list[Column]:
        """``one_hot`` as a column for each category."""
        return [F.get(self.one_hot(c), F.lit(i)) for i in range(len(self.vocab[c]))]

    def features(self) -> Column:
        """All features of a row as an array."""
        numeric = self.numeric_exprs()
        if self.encoding == "ordinal":
            return F.array(*numeric, *[self.ordinal_code(c) for c in self.cat_cols])
        return F.concat(F.array(*numeric).cast("array<double>"), *[self.one_hot(c) for c in self.cat_cols])

    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.num_cols]
        for c in self.cat_cols:
            if self.encoding == "ordinal":
                names.append(f"cat__{c}")
            else:
                names += [f"cat__{c}_{fmt_category(v)}" for v in self.vocab[c]]
        return names

    def transform(self, df: DataFrame, keep: list[str], out: str = "features") -> DataFrame:
        """``keep`` columns plus the feature vector ``out``, sparse where that is smaller."""
        if self.encoding == "ordinal":
            return df.select(*keep, array_to_vector(self.features()).alias(out))
        known = [c for c in self.cat_cols if self.vocab[c]]
        numeric = array_to_vector(F.array(*self.numeric_exprs()).cast("array<double>"))
        # An unseen category, place 0, goes behind the known ones; the encoder leaves its vector empty.
        place = lambda c: ((self._place(c) + len(self.vocab[c])) % (len(self.vocab[c]) + 1)).cast("double")
        rows = df.select(*keep, numeric.alias("_numeric"), *[place(c).alias(f"_at_{c}") for c in known])
        rows = VectorSizeHint(inputCol="_numeric", size=len(self.num_cols), handleInvalid="optimistic").transform(rows)
        at, hot = [f"_at_{c}" for c in known], [f"_hot_{c}" for c in known]
        if known:
            last = df.sparkSession.range(1).select(*[F.lit(len(self.vocab[c]) - 1.0).alias(f"_at_{c}") for c in known])
            rows = OneHotEncoder(inputCols=at, outputCols=hot, handleInvalid="keep").fit(last).transform(rows)
        rows = VectorAssembler(inputCols=["_numeric", *hot], outputCol=out, handleInvalid="keep").transform(rows)
        return rows.drop("_numeric", *at, *hot)

    def transform_array(self, df: DataFrame, keep: list[str], out: str = "features") -> DataFrame:
        return df.select(*keep, self.features().alias(out))

    @property
    def width(self) -> int:
        return len(self.feature_names())


def vocab_type(values: list):
    if values and isinstance(values[0], str):
        return "string"
    return "bigint"


def fmt_category(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)
