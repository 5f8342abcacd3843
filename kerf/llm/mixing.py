"""Sampling a corpus to target shares of tokens along several dimensions at once.

Tokens are totalled per cell, a combination of levels such as (source, language, topic). Iterative
proportional fitting (Deming and Stephan, 1940) then rescales the cells' weights to each dimension's
targets in turn until all hold together. A cell's weight, held at 1, is its documents' probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.llm.frames import Lookup, store, unwrap_row, wrap_row

# Words that mark a few broad subjects, for corpora that come without topics.
TOPIC_KEYWORDS = {
    "commerce": ("price", "discount", "shipping", "invoice", "payment", "customer"),
    "computing": ("software", "server", "database", "api", "password", "token"),
    "health": ("patient", "disease", "doctor", "symptoms", "treatment", "vaccine"),
    "law": ("license", "licensed", "copyright", "court", "statute", "liability"),
    "science": (
        "experiment",
        "theorem",
        "hypothesis",
        "molecule",
        "physics",
        "species",
    ),
    "sport": ("football", "tournament", "league", "championship", "coach", "athlete"),
}
MAX_WEIGHT = 1e9
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Temperature:
    """Shares in proportion to tokens ** (1 / value): 1 keeps the natural mix, more flattens it."""

    value: float = 1.0


Target = Mapping[str | None, float] | Temperature


def with_topic_and_size(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add `n_tokens`, the words of `text`, and `topic`, that with most distinct keywords in it.

    Ties go to the first topic by name. A text without keywords, even a null one, is "general".
    """
    words = F.array_remove(
        F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s\p{Punct}]+"), ""
    )
    known = F.lit(sorted({word for some in keywords.values() for word in some}))
    found = wrap_row(docs, words=words).select(
        "row",
        F.size("words").alias("size"),
        F.array_intersect("words", known).alias("found"),
    )

    def claim(topic: str) -> Column:
        votes = F.size(F.array_intersect("found", F.lit(list(keywords[topic]))))
        return F.struct((-votes).alias("rank"), F.lit(topic).alias("topic"))

    best = F.array_min(F.array(*map(claim, keywords)))["topic"]
    topic = F.when(F.size("found") > 0, best).otherwise("general")
    return unwrap_row(found, topic=topic, n_tokens=F.col("size").cast("long"))


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tokens: str = "n_tokens",
    seed: int = 0,
    max_sweeps: int = 200,
) -> DataFrame:
    """Add each document's `probability`, and whether it is `selected`, replacing such columns.

    `targets` gives, for each column that is a dimension, a temperature or the relative weights of
    its levels; levels that are not named get none. The selection holds `keep_share` of all `tokens`
    in expectation. No document is repeated: a level that is too small for its share is taken whole
    and the others make up for it. Targets that cannot hold together are approached for
    `max_sweeps` sweeps, with the last dimension having the last word.

    Null is a level like any other. Null and negative token counts are 0. The draw is a hash of
    `seed`, `doc_id` and `text`, so it survives retries, and repeated rows stay or go together.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError("Give at least one target, and a share above 0 and at most 1")
    dimensions = [f"level_{number}" for number in range(len(targets))]
    rows = wrap_row(
        docs,
        **{
            dimension: _level_join_key(F.col(name))
            for dimension, name in zip(dimensions, targets)
        },
        tokens=F.greatest(tokens, F.lit(0)).cast("double"),
        draw=F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
        / 2.0**53,
    )
    cells = store(rows.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")))
    goals = _compute_token_targets(
        cells, dict(zip(dimensions, targets.values())), keep_share
    )
    for dimension in dimensions:
        cells = goals.named("dimension", dimension, f"{dimension}_goal").join_to(
            cells.withColumn("dimension", F.lit(dimension)), "dimension", dimension
        )
    cells = Lookup.of(
        cells.drop("dimension").withColumn("weight", F.lit(float(keep_share)))
    )
    raked = (_rake_in_memory if cells.small else _rake_distributed)(
        cells.rows, dimensions, max_sweeps
    )
    chances = replace(
        cells,
        rows=raked.select(*dimensions, F.least("weight", F.lit(1.0)).alias("chance")),
    )
    rows = chances.join_to(rows, *dimensions, how="left")
    chance = F.coalesce("chance", F.lit(0.0))
    return unwrap_row(rows, probability=chance, selected=F.col("draw") < chance)


def _level_join_key(value: Column) -> Column:
    """A join key for a level, in which null differs from every string."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _compute_token_targets(
    cells: DataFrame, targets: Mapping[str, Target], keep_share: float
) -> Lookup:
    """(dimension, level, goal): the tokens to take, with what small levels lack spread over the rest."""

    def share(target: Target) -> Column:
        if isinstance(target, Temperature):
            return F.col("supply") ** (1 / target.value)
        names = (_level_join_key(F.lit(level)) for level in target)
        weights = list(map(float, target.values()))
        return F.coalesce(
            F.map_from_arrays(F.array(*names), F.lit(weights))[F.col("level")],
            F.lit(0.0),
        )

    def by_dimension(values: Mapping[str, Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("dimension") == name, value)
                for name, value in values.items()
            )
        )

    levels = cells.unpivot("tokens", list(targets), "dimension", "level")
    levels = levels.groupBy("dimension", "level").agg(F.sum("tokens").alias("supply"))
    shares = {name: share(target) for name, target in targets.items()}
    levels = store(levels.withColumn("share", by_dimension(shares)))
    scales = dict.fromkeys(targets, 0.0)
    while True:
        wanted = F.col("share") * by_dimension(
            {name: F.lit(scale) for name, scale in scales.items()}
        )
        taken_whole = F.sum(
            F.when(wanted >= F.col("supply"), F.col("supply")).otherwise(0)
        )
        left_over = keep_share * F.sum("supply") - taken_whole
        scale = F.try_divide(
            left_over, F.sum(F.when(wanted < F.col("supply"), F.col("share")))
        )
        found = levels.groupBy("dimension").agg(F.coalesce(scale, F.lit(0.0))).collect()
        if not (
            raised := {
                name: scale
                for name, scale in found
                if scale > scales[name] * (1 + 1e-12)
            }
        ):
            return Lookup.of(
                levels.select(
                    "dimension", "level", F.least(wanted, "supply").alias("goal")
                )
            )
        scales |= raised


def _rake_in_memory(
    cells: DataFrame, dimensions: Sequence[str], max_sweeps: int
) -> DataFrame:
    """Fit a table of cells that was measured to be small enough for a broadcast."""
    table = cells.toArrow().combine_chunks()
    levels = {
        name: pc.index_in(table[name], table[name]).to_numpy() for name in dimensions
    }
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    for _ in range(max_sweeps):
        before = np.minimum(weights, 1)
        for name, level in levels.items():
            taken = np.bincount(level, tokens * np.minimum(weights, 1))[level]
            goals = table[f"{name}_goal"].to_numpy()
            factors = np.divide(goals, taken, out=np.ones(len(level)), where=taken > 0)
            weights = np.minimum(weights * factors, MAX_WEIGHT)
        if np.abs(np.minimum(weights, 1) - before).max(initial=0) < TOLERANCE:
            break
    fitted = table.select(dimensions).append_column("weight", pa.array(weights))
    return cells.sparkSession.createDataFrame(fitted)


def _rake_distributed(
    cells: DataFrame, dimensions: Sequence[str], max_sweeps: int
) -> DataFrame:
    """The same fit for any number of cells, as when every web host is a source."""
    chance = F.least("weight", F.lit(1.0))
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", chance)
        for name in dimensions:
            taken = Lookup.of(
                cells.groupBy(name).agg(F.sum(F.col("tokens") * chance).alias("taken"))
            )
            factor = F.coalesce(F.try_divide(f"{name}_goal", "taken"), F.lit(1.0))
            weight = F.least(F.col("weight") * factor, F.lit(MAX_WEIGHT))
            cells = store(
                taken.join_to(cells, name).withColumn("weight", weight).drop("taken")
            )
        if cells.filter(F.abs(chance - F.col("before")) >= TOLERANCE).isEmpty():
            break
    return cells
