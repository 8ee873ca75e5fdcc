"""Line-level deduplication across documents, backed by an incremental index.

Texts are split on ``\\n``. A line's deduplication key is the line with whitespace trimmed and A-Z lowercased.
For the 128-bit hash of each key, the index stores the few largest ids of the documents containing it. This is enough
to decide whether a line is repeated and which document keeps it, using space independent of the number of duplicates.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playa.llm.sorted_runs import SortedRuns
from playa.llm.texts import WHITE_SPACE
from playa.operators.columns import union_by_name
from playa.scratch import leaves_only_result, materialize, new_folder

_HASH = ["hash_high", "hash_low"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class LineRule:
    """Thresholds for line deduplication.

    A line whose key has at least ``min_chars`` characters and occurs in at least ``min_documents`` documents is kept
    only in the one with the largest id.
    """

    min_chars: int = 20
    min_documents: int = 3


class LineIndex:
    """Incremental line index, stored as levelled sorted runs in ``folder``. Always reopen a folder with the same rule.

    Results are independent of batch boundaries and batch order, and adding a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineRule = LineRule(),
        fan_in: int = 3,
    ):
        self.rule = rule
        self.runs = SortedRuns(
            spark,
            folder,
            "hash_high long, hash_low long, doc_id long, place int",
            _HASH,
            fan_in,
        )

    def add(self, docs: DataFrame) -> None:
        self.add_lines(_hash_lines(docs, self.rule))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Deduplicate already indexed documents like :func:`drop_repeated_lines`, against all batches added so far."""
        return _remove_lines(docs, _find_dropped_lines_with_index(docs, self))

    def add_lines(self, lines: DataFrame) -> None:
        self.runs.append(self.news(lines))
        self.runs.compact(self._largest_holders)

    def news(self, lines: DataFrame) -> DataFrame:
        """Return new index entries for ``lines``.

        An entry is skipped if a run already contains it or has ``min_documents`` larger ids for the same line.
        """
        new_entries = self._largest_holders(lines)
        for run in self.runs.live():
            existing = (
                self.runs.read(run)
                .toDF("known_high", "known_low", "holder", "holder_place")
                .hint("merge")
            )
            same_line = F.expr("hash_high = known_high AND hash_low = known_low")
            superseded = (F.col("holder_place") == self.rule.min_documents) & F.expr(
                "holder > doc_id"
            )
            new_entries = new_entries.join(
                existing,
                same_line & (F.expr("holder = doc_id") | superseded),
                "left_anti",
            )
        return new_entries

    def holders_of(self, lines: DataFrame) -> DataFrame:
        """Look up the index entries for ``lines``. Runs are searched in place, so only the line hashes are shuffled."""
        lookup_keys = lines.select(*_HASH).distinct()
        matches = [
            self.runs.read(run).join(lookup_keys, _HASH, "left_semi")
            for run in self.runs.live()
        ]
        return union_by_name(matches) if matches else self.runs.read_together([])

    def repeated(self, among: DataFrame | None = None) -> DataFrame:
        """Return each repeated line's hash and ``keeper`` document id, optionally limited to the lines in ``among``."""
        entries = (
            self.runs.read_together(self.runs.live())
            if among is None
            else materialize(self.holders_of(among))
        )
        top_docs = self._largest_holders(entries)
        lines = top_docs.groupBy(*_HASH).agg(
            F.max("doc_id").alias("keeper"), F.max("place").alias("holders")
        )
        return materialize(
            lines.filter(F.col("holders") == self.rule.min_documents).drop("holders")
        )

    def _largest_holders(self, lines: DataFrame) -> DataFrame:
        """Return the ``min_documents`` largest document ids for each line hash.

        Spark also applies the rank limit before the shuffle, so each task emits only a few rows for a hot key.
        """
        rank = F.dense_rank().over(Window.partitionBy(*_HASH).orderBy(F.desc("doc_id")))
        ranked = lines.select(*_HASH, "doc_id", rank.alias("place"))
        return ranked.filter(F.col("place") <= self.rule.min_documents).distinct()


def drop_repeated_lines(
    docs: DataFrame, rule: LineRule = LineRule(), batches: int = 4
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    The corpus is loaded into a new index in ``batches`` id ranges, in descending order. A null text counts as one
    empty line and becomes an empty string. Rows sharing an id count as one document, and each is cleaned. Rows with a
    null id are not indexed and keep all their lines. Existing output columns are overwritten; others are preserved.
    Empty input gives empty output.
    """
    return _remove_lines(docs, _find_dropped_lines_in_batches(docs, rule, batches))


@leaves_only_result
def _find_dropped_lines_in_batches(
    docs: DataFrame, rule: LineRule, batches: int
) -> DataFrame:
    lines = materialize(_hash_lines(docs, rule))
    index = LineIndex(docs.sparkSession, new_folder(docs.sparkSession, "lines"), rule)
    bounds = sorted(
        set(
            docs.approxQuantile(
                "doc_id", [step / batches for step in range(batches)], 0.01
            )[1:]
        )
    )
    above_bounds = [
        F.lit(False),
        *(F.col("doc_id") > bound for bound in reversed(bounds)),
        F.lit(True),
    ]
    for above_upper, above_lower in pairwise(above_bounds):
        index.add_lines(lines.filter(above_lower & ~above_upper))
    return _find_dropped_lines(lines, index.repeated())


@leaves_only_result
def _find_dropped_lines_with_index(docs: DataFrame, index: LineIndex) -> DataFrame:
    lines = materialize(_hash_lines(docs, index.rule))
    return _find_dropped_lines(lines, index.repeated(among=lines))


def _hash_lines(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Return the hash and line number of each line meeting ``min_chars``. ``text_hash`` disambiguates duplicate ids."""
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= rule.min_chars
    )
    hashes = [
        F.xxhash64(F.lit(seed), "key").alias(name) for seed, name in enumerate(_HASH)
    ]
    return lines.withColumn("key", _ascii_lower(F.col("line"))).select(
        *hashes, "doc_id", "text_hash", "line_no"
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also change non-ASCII letters."""
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, _UPPER, _UPPER.lower())
    )


def _find_dropped_lines(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Return the line numbers to drop per text. ``repeated`` is materialized so Spark can split skewed partitions."""
    dropped_lines = lines.join(repeated, _HASH).filter("doc_id != keeper")
    return dropped_lines.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("line_numbers")
    )


def _remove_lines(docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    texts = docs.select(F.struct("*").alias("row"))
    same_text = (F.col("row.doc_id") == F.col("doc_id")) & (
        F.xxhash64("row.text") == F.col("text_hash")
    )
    split_docs = texts.join(dropped_lines, same_text, "left").select(
        "row",
        F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
        F.coalesce("line_numbers", F.array()).alias("lost"),
    )
    retained = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), lost), number -> lines[number])"
    )
    cleaned = (
        F.col("row")
        .withField("text", F.array_join(retained, "\n"))
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.size("lost").cast("long"))
    )
    return split_docs.select(cleaned.alias("row")).select("row.*")
