"""Conversations with typed content parts rendered as training strings, and read back from them.

Each turn is a list of parts (text, image, audio or document).  A visitor
turns the parts into one string in order: text is escaped, an attachment
becomes a placeholder, and its reference and the tokens it will expand to are
recorded.  Turns are framed as ``<|im_start|>role``, line feed, content,
``<|im_end|>``.  Only the content of assistant turns counts for the loss.

A text may hold anything, control strings included: a backslash is put after
the first character of each, and one more where backslashes already follow
it, so escaping can be undone exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
START, END = "<|im_start|>", "<|im_end|>"
# A control string is one of these openings followed by one of these endings.
_CONTROL = r"([<\[])%s(\|(?:im_start|im_end|image|audio|document)\|>|/?s>|/?INST\])"


@dataclass(frozen=True)
class Expansion:
    """Tokens that an attachment takes in the model's input."""

    image_patch: int = 28
    audio_per_second: float = 25.0
    document_per_page: int = 600


def escape(text: Column) -> Column:
    """Break up every control string in a text."""
    return F.regexp_replace(text, _CONTROL % r"(\\*)", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _CONTROL % r"\\(\\*)", "$1$2$3")


def text_part(text: Column) -> Column:
    """A message of plain text as an array of one part."""
    empty = {k: F.lit(None) for k in ("ref", "width", "height", "seconds", "pages")}
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), *[v.alias(k) for k, v in empty.items()])
    return F.array(part).cast(f"array<{PART}>")


def _tokens(part: Column, expansion: Expansion) -> Column:
    patches = [F.ceil(part[side] / expansion.image_patch) for side in ("width", "height")]
    count = (F.when(part["kind"] == "image", patches[0] * patches[1])
             .when(part["kind"] == "audio", F.ceil(part["seconds"] * expansion.audio_per_second))
             .when(part["kind"] == "document", part["pages"] * expansion.document_per_page))
    return F.greatest(F.coalesce(count.cast("long"), F.lit(1).cast("long")), F.lit(1).cast("long"))


def _is_attachment(part: Column) -> Column:
    return part["kind"].isin("image", "audio", "document")


def content_of(parts: Column) -> Column:
    """The parts in order as one string: escaped texts and placeholders.

    Texts between two attachments are escaped as one, so a control string
    can't be put together from several parts.  A null text, part or array
    adds nothing; a part of unknown kind counts as text.
    """
    # Places of the attachments, from 1; a run of texts lies between two of them.
    at = F.array_compact(F.transform(parts, lambda p, i: F.when(_is_attachment(p), i + 1)))

    def run(after: Column, until: Column) -> Column:
        texts = F.transform(F.slice(parts, after + 1, until - after - 1), lambda p: p["text"])
        # There is no part, and so no placeholder, after the last run.
        placeholder = F.concat(F.lit("<|"), F.get(parts, until - 1)["kind"], F.lit("|>"))
        return F.concat(escape(F.array_join(texts, "")), F.coalesce(placeholder, F.lit("")))

    runs = F.zip_with(F.concat(F.array(F.lit(0)), at), F.concat(at, F.array(F.size(parts) + 1)), run)
    return F.coalesce(F.array_join(runs, ""), F.lit(""))


def attachments_of(parts: Column, expansion: Expansion = Expansion()) -> Column:
    """Kind, reference and token count of each placeholder, in order."""
    found = F.transform(F.filter(parts, lambda p: _is_attachment(p)), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p, expansion).alias("tokens")))
    return F.coalesce(found, F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>"))


def format_conversations(messages: DataFrame, expansion: Expansion = Expansion()) -> DataFrame:
    """One row per ``conv_id``: ``segments``, ``formatted`` and ``attachments``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array
    of ``PART``); other columns are ignored.  Turns are ordered by ``turn``
    (null first), then role and content, and repeated rows stay.
    ``segments`` cuts ``formatted`` into pieces, each with a flag whether it
    counts for the loss.  A conversation becomes one string, so a single one
    is limited to Spark's 2 GB per value.
    """
    turns = messages.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), content_of(F.col("parts")).alias("content"),
                            attachments_of(F.col("parts"), expansion).alias("attachments")).alias("turn"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        piece(t["content"], t["role"] == "assistant"), piece(F.lit(END), F.lit(False)))))
    return (grouped.select("conv_id", segments.alias("segments"), F.flatten("turns.attachments").alias("attachments"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "attachments"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation (placeholders stay as they are)."""
    framed = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda t: t != "")
    return F.transform(framed, lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))


def read_loss_text(segments: Column) -> Column:
    """The text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def format_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations contain, read back from them: turn counts, lengths and digests."""
    back = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), "attachments",
                            read_loss_text(F.col("segments")).alias("loss"), F.length("formatted").alias("chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"), F.size("attachments").cast("long").alias("n_attachments"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest the result."""
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    return format_digests(format_conversations(messages))
