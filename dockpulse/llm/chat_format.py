"""Render conversations of typed content parts as training text, with a loss mask and a list of attachments.

A turn is rendered as ``<|im_start|>ROLE``, a newline, its newline-separated parts, ``<|im_end|>`` and a newline.
Every special token starts with ``<|``. In text content, that prefix and its escaped forms get an extra backslash
after the ``<``, which prevents injection of turns or placeholders. All other text is unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
PART_TYPES = ("text", "image", "audio", "document")

_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>\n"
_SEGMENT_KEY = ["conv_id", "segment"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


@dataclass(frozen=True)
class PartVisitor:
    """Converts a content part to its rendered ``text`` and the ``n_tokens`` that a model expands it to.

    Each ``visit_TYPE`` method handles one part type; override it to support another model. An attachment with a
    missing or invalid size counts as one token.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Treat a null part or type as text, and unknown types as opaque attachments."""
        result = self._placeholder("attachment", F.lit(1))
        for part_type in PART_TYPES:
            is_type = F.coalesce(part["type"], F.lit("text")) == part_type
            result = F.when(
                is_type, getattr(self, f"visit_{part_type}")(part)
            ).otherwise(result)
        return result

    def visit_text(self, part: Column) -> Column:
        text = escape(F.coalesce(part["text"], F.lit("")))
        return F.struct(text.alias("text"), F.lit(None).cast("long").alias("n_tokens"))

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            F.ceil(F.greatest(part[dim], F.lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._placeholder("image", patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio", F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(
            "document", part["pages"].cast("long") * self.tokens_per_page
        )

    @staticmethod
    def _placeholder(name: str, n_tokens: Column) -> Column:
        token_count = F.greatest(n_tokens.try_cast("int"), F.lit(1)).cast("long")
        return F.struct(
            F.lit(f"<|{name}|>").alias("text"), token_count.alias("n_tokens")
        )


def wrap_text_turns(turns_df: DataFrame) -> DataFrame:
    """Wrap each turn's ``text`` in a single-element ``parts`` array."""
    part = F.struct(F.lit("text"), F.col("text"), *[F.lit(None)] * 5).cast(PART_SCHEMA)
    return turns_df.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_chats(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 1024,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts``: array of ``PART_SCHEMA``) as one row per ``segment``.

    A segment covers ``segment_turns`` consecutive turn numbers, so very long conversations are split across tasks
    while typical ones fit in one row. Each row has the formatted ``text``, the ``loss_spans`` covering the text parts
    of ``trained_role``, the ``attachments`` in placeholder order, and their total ``attachment_tokens``.
    Offsets are zero-based and measured in code points.

    Turns are not deduplicated. Turns without a number come last, in the null segment, and ties are broken by role
    and then content. A null role or text is treated as empty, and null or empty ``parts`` as one empty text part.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    turn_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("turn", "role", "parts")
    ranked_df = turns_df.select(
        "conv_id",
        F.expr(f"turn div {segment_turns:d}").alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.when(F.size("parts") > 0, F.col("parts"))
        .otherwise(F.array(F.lit(None).cast(PART_SCHEMA)))
        .alias("parts"),
    ).withColumn("rank", F.row_number().over(turn_window))
    parts_df = ranked_df.select(
        *ranked_df.drop("parts").columns,
        F.size("parts").alias("n_parts"),
        F.posexplode("parts").alias("place", "part"),
    )

    header = F.concat(F.lit(_TURN_START), F.url_encode("role"))
    prefix = F.concat(F.when(F.col("place") == 0, header).otherwise(""), F.lit("\n"))
    suffix = F.when(F.col("place") == F.col("n_parts") - 1, _TURN_END).otherwise("")
    preceding_window = (
        Window.partitionBy(*_SEGMENT_KEY)
        .orderBy("rank", "place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rendered_df = (
        parts_df.withColumn("visited", visitor.visit(F.col("part")))
        .withColumn("written", F.concat(prefix, "visited.text", suffix))
        .withColumn(
            "start",
            F.zeroifnull(F.sum(F.length("written")).over(preceding_window))
            + F.length(prefix),
        )
    )

    is_text = F.col("visited.n_tokens").isNull()
    span = F.struct("start", F.length("visited.text").cast("long").alias("length"))
    attachment = F.struct("start", "turn", "part.type", "part.uri", "visited.n_tokens")
    return rendered_df.groupBy(*_SEGMENT_KEY).agg(
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("start", "written")))["written"]
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(is_text & (F.col("role") == trained_role), span))
        ).alias("loss_spans"),
        F.sort_array(F.collect_list(F.when(~is_text, attachment))).alias("attachments"),
        F.zeroifnull(F.sum("visited.n_tokens")).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(turn, "\n", 2)
        return F.struct(
            F.url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return F.transform(
        F.regexp_extract_all(
            text, F.lit(rf"(?s)\Q{_TURN_START}\E(.*?)\Q{_TURN_END}\E"), 1
        ),
        parse_turn,
    )


def extract_masked_text(text: Column, spans: Column) -> Column:
    """Extract and unescape the spans covered by the loss mask, and concatenate them without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(text, (span["start"] + 1).cast("int"), span["length"].cast("int"))
        )

    return F.concat_ws("", F.transform(spans, extract_span))


def audit_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted segments and compute counts and SHA-256 digests for each conversation.

    Hashing needs the full input at once, so unlike in the formatter, each conversation must fit in a single task.
    """
    turns = parse_turns(F.col("text"))
    segments_df = formatted_df.select(
        "conv_id",
        F.length("text").alias("length"),
        F.struct(
            F.isnull("segment"),
            "segment",
            F.transform(
                turns,
                lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
            ).alias("turns"),
            extract_masked_text(F.col("text"), F.col("loss_spans")).alias("masked"),
        ).alias("read"),
    )
    conversations_df = segments_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("read")).alias("read"),
        F.sum("length").alias("formatted_chars"),
    )
    masked_text = F.concat_ws("", "read.masked")
    return conversations_df.select(
        "conv_id",
        F.size(F.flatten("read.turns")).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", F.flatten("read.turns")), 256).alias("turns_sha256"),
        F.length(masked_text).cast("long").alias("loss_chars"),
        F.sha2(masked_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
