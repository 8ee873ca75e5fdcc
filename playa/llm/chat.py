"""Format conversations as training text that is guaranteed to parse back into the same turns.

The grammar is ``(opening role separator text closing)*``. Roles and texts cannot contain unescaped delimiters, and
a backslash escapes the special character that follows it. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.operators.ordered import with_cumulative_counts
from playa.operators.sizing import apply_by_group_size
from playa.scratch import materialize

PART_CHARS = 1_000_000

_PART = ["conv_id", "is_split", "part"]


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally and is also valid inside a character class."""
    return "".join(f"\\x{{{ord(char):x}}}" for char in text)


class _Field:
    """A grammar field that cannot contain ``delimiters``. Their first and last characters are special characters."""

    def __init__(self, *delimiters: str):
        self._controls = [delimiter.strip() or delimiter for delimiter in delimiters]
        self._special = _escape_regex(
            "\\" + "".join(delimiter[0] + delimiter[-1] for delimiter in self._controls)
        )

    def pattern(self) -> str:
        """Return the field's regex. Possessive quantifiers avoid backtracking and stack overflows on long fields."""
        delimiter_regex = "|".join(map(_escape_regex, self._controls))
        return rf"((?:[^{self._special}]++|\\[{self._special}]|(?!{delimiter_regex})[{self._special}])*+)"

    def escapings(self, content: Column) -> list[Column]:
        """Return ``content`` at increasing escape levels: none, delimiters only, and all special characters."""
        delimiter_ends = "|".join(
            f"(?<={_escape_regex(delim[:-1])}){_escape_regex(delim[-1])}"
            for delim in self._controls
        )
        return [
            content,
            *(
                F.regexp_replace(content, regex, r"\\$0")
                for regex in (delimiter_ends, f"[{self._special}]")
            ),
        ]

    def unescape(self, content: Column) -> Column:
        return F.regexp_replace(content, rf"\\([{self._special}])", "$1")


@dataclass(frozen=True)
class ChatTemplate:
    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"

    def __post_init__(self):
        if any(
            not marker or "\\" in marker
            for marker in (self.opening, self.separator, self.closing)
        ):
            raise ValueError(
                "the markers of a template must be non-empty and hold no backslash"
            )

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(
            F.lit(self.opening), role, F.lit(self.separator), text, F.lit(self.closing)
        )

    def parse(self, rendered: Column) -> Column:
        """Parse ``rendered`` into an array of (``role``, ``text``) turns, or null unless it fully matches the grammar."""
        turn_regex = (
            f"{_escape_regex(self.opening)}{self._role.pattern()}{_escape_regex(self.separator)}"
            f"{self._text.pattern()}{_escape_regex(self.closing)}"
        )
        roles, texts = (
            F.regexp_extract_all(rendered, F.lit(rf"\G{turn_regex}"), group)
            for group in (1, 2)
        )
        turns = F.zip_with(
            roles,
            texts,
            lambda role, text: _turn(self._role.unescape(role), self.unescape(text)),
        )
        return F.when(rendered.rlike(rf"\A(?:{turn_regex})*+\z"), turns)

    def escape(self, role: Column, text: Column) -> Column:
        """Escape the turn at the lowest level that survives a render/parse round trip. The highest always does."""
        expected = F.array(_turn(role, text))
        variants = zip(
            self._role.escapings(role), self._text.escapings(text), strict=True
        )
        return F.coalesce(
            *(
                F.when(self.parse(self.render(*variant)) == expected, _turn(*variant))
                for variant in variants
            )
        )

    def unescape(self, text: Column) -> Column:
        return self._text.unescape(text)

    @property
    def _role(self) -> _Field:
        return _Field(self.opening, self.separator, self.closing)

    @property
    def _text(self) -> _Field:
        return _Field(self.opening, self.closing)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation as one ``formatted`` text.

    ``loss_spans`` holds the zero-based ``start`` and the ``length`` of the text of each turn in ``loss_roles``, and
    ``n_escaped`` counts the turns that needed escaping. Each result is parsed back, and the job fails if it differs
    from its source. Conversations longer than ``part_chars`` are split at turn boundaries into rows of about that
    size, ordered by ``part`` and flagged ``is_split``, so that no single task collects the whole conversation.

    Null roles and texts are treated as empty. Null turn numbers sort last; ties, including duplicate rows, are all
    kept and sorted by role and text. Rows with a null ``conv_id`` are dropped and other columns are ignored.
    Empty input produces empty output.
    """
    role, text = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    source_df = turns_df.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
            "source"
        ),
        F.length(template.render(role, text)).cast("long").alias("count"),
    )
    oversized_df = (
        source_df.groupBy("conv_id")
        .agg(F.sum("count").alias("chars"))
        .filter(F.col("chars") > part_chars)
    )
    parts_df = apply_by_group_size(
        source_df,
        oversized_df.select("conv_id"),
        small=lambda df: df.selectExpr(
            "conv_id", "false AS is_split", "0L AS part", "source"
        ),
        large=lambda df: _split_into_parts(df, part_chars),
    )
    return _assemble(parts_df, template, loss_roles)


def summarize_formatted(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the turns and loss spans in the rendered text.

    Each turn is hashed as role, newline, text, newline. SHA-256 cannot be partially aggregated, so the parts of a
    split conversation are collected into a single row here.
    """
    text, newline = F.col("formatted"), F.lit("\n")
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(text.substr(span.start + 1, span["length"])),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    parts_df = formatted_df.withColumn("turns", template.parse(text)).select(
        *_PART,
        F.size("turns").cast("long").alias("n_turns"),
        F.length(text).cast("long").alias("formatted_chars"),
        F.array_join(serialized_turns, "").alias("listed"),
        F.array_join(loss_texts, "").alias("masked"),
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    text_aggs = [
        F.array_join(_collect_sorted("part", name)[name], "").alias(name)
        for name in ("listed", "masked")
    ]
    merged_df = (
        parts_df.filter("is_split").groupBy("conv_id").agg(*sum_aggs, *text_aggs)
    )
    return merged_df.unionByName(
        parts_df.filter("NOT is_split").select(merged_df.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("listed", 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _collect_sorted(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _split_into_parts(df: DataFrame, part_chars: int) -> DataFrame:
    """Assign turns to parts by cumulative length. A unique tiebreaker lets duplicate rows go to different parts."""
    sort_key = F.col("source").withField("serial", F.monotonically_increasing_id())
    cumulative_df = with_cumulative_counts(
        materialize(df.withColumn("source", sort_key)), ["conv_id"], "source"
    )
    part = F.expr(f"below DIV {int(part_chars)} AS part")
    source = F.col("source").dropFields("serial").alias("source")
    return cumulative_df.select("conv_id", F.lit(True).alias("is_split"), part, source)


def _assemble(
    parts_df: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    turn_window = Window.partitionBy(*_PART).orderBy("source")
    preceding_window = (
        Window.partitionBy(*_PART)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Number the rows first, so the only shuffle carries each text once, without its escaped and rendered copies.
    grouped_df = (
        parts_df.withColumn("position", F.row_number().over(turn_window))
        .withColumn("plain", _turn(F.col("source.role"), F.col("source.text")))
        .withColumn(
            "escaped", template.escape(F.col("source.role"), F.col("source.text"))
        )
        .withColumn(
            "rendered", template.render(F.col("escaped.role"), F.col("escaped.text"))
        )
        .withColumn(
            "offset",
            F.coalesce(
                F.sum(F.length("rendered")).over(preceding_window), F.lit(0)
            ).cast("int"),
        )
        .groupBy(*_PART)
        .agg(_collect_sorted("offset", "plain", "escaped", "rendered").alias("turns"))
        .withColumn("formatted", F.array_join("turns.rendered", ""))
    )

    def build_loss_span(turn: Column) -> Column:
        start = (
            turn.offset
            + F.length(turn.escaped.role)
            + len(template.opening + template.separator)
        )
        return F.struct(
            start.alias("start"), F.length(turn.escaped.text).alias("length")
        )

    round_trip_ok = template.parse(F.col("formatted")) == F.col("turns.plain")
    round_trip_error = F.raise_error(
        F.format_string("conversation %s does not parse back into its turns", "conv_id")
    )
    return grouped_df.select(
        *_PART,
        F.when(round_trip_ok, F.col("formatted"))
        .otherwise(round_trip_error)
        .alias("formatted"),
        F.transform(
            F.filter("turns", lambda turn: turn.plain.role.isin(*loss_roles)),
            build_loss_span,
        ).alias("loss_spans"),
        F.size(F.filter("turns", lambda turn: turn.plain != turn.escaped)).alias(
            "n_escaped"
        ),
    )
