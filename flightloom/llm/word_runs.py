"""Handle long runs of a repeated word, which match every other run of that word.

A run is *isolated* if no passage can extend from it to another run of the same word without a different seed in
between. A passage matching two isolated runs therefore either lies inside them, where only the run lengths matter,
or has a seed adjacent to both.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.llm.arrays import runs
from flightloom.llm.words import Words


def find_isolated_runs(
    words: Words, min_size: int, seed_words: int, max_gap: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each isolated run of at least `min_size` words.

    More than `max_gap` other words must separate it from any run of `seed_words` or more of the same word in its text.
    """
    text_idx = words.owners()
    starts, sizes = runs(words.hashes, text_idx)
    starts, ends = starts[sizes >= seed_words], (starts + sizes)[sizes >= seed_words]
    order = np.argsort(words.hashes[starts], kind="stable")
    starts, ends = starts[order], ends[order]
    run_hashes = words.hashes[starts]
    text_idx = text_idx[starts]
    is_isolated = ends - starts >= min_size
    for run in np.flatnonzero(
        (run_hashes[:-1] == run_hashes[1:]) & (text_idx[:-1] == text_idx[1:])
    ).tolist():
        if (
            np.count_nonzero(
                words.hashes[ends[run] : starts[run + 1]] != run_hashes[run]
            )
            <= max_gap
        ):
            is_isolated[run : run + 2] = False
    return text_idx[is_isolated], starts[is_isolated], ends[is_isolated]


def find_run_sources(runs_df: DataFrame) -> DataFrame:
    """Return `text_no` and `source_no` for all passages inside the given runs (`word`, `size`, `doc_id`, `text_no`).

    The earliest text with a run at least as long contains all of a run's passages. Only a run longer than every
    earlier one is paired with all of them. Each word's window partition has one row per size, so a partition of
    n rows requires at least n * n / 2 words of input.
    """
    sources = runs_df.select(
        "word", "size", F.struct("doc_id", "text_no").alias("source")
    )
    by_size = sources.groupBy("word", "size").agg(F.min("source").alias("source"))
    earliest = by_size.withColumn(
        "source",
        F.min("source").over(Window.partitionBy("word").orderBy(F.desc("size"))),
    )
    joined = runs_df.join(earliest, ["word", "size"])
    is_earlier = F.col("source.doc_id") < F.col("doc_id")
    longest = (
        joined.filter(~is_earlier).drop("source").join(sources.drop("size"), "word")
    )
    return (
        joined.unionByName(longest)
        .filter(is_earlier)
        .select("text_no", F.col("source.text_no").alias("source_no"))
    )
