"""Conversations as token trees: turns that conversations share are stored once.

Conversations that start with the same turns follow the same path from the
root of a tree and part where they differ. A tree's tokens are laid out depth
first. Each turn carries the position of its first token in its conversation
and the intervals of the layout that hold its ancestors, which are all it may
attend to besides itself; so a model can train on the tree as on its
conversations one by one.

A turn belongs to the conversation with the smallest id among those that share
it. The turns a conversation owns are then the end of its path, and the tree is
one of conversations, each hanging where it leaves another's turns. Laying
whole ends out in order, those that leave deepest first, is the depth-first
order. No tree is ever gathered in one task; a single conversation is.

Template: ``<|im_start|>role\\ntext<|im_end|>\\n``. A backslash is put into every
``<|`` of a text, and one more where there were some already, so texts can't
forge a turn and come back as they were. The loss mask covers what assistants
say, without the marks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import lists_of, map_rows, vocabulary_bytes
from meterline.llm.token_blocks import VOCABULARY_FILE, WordTokenizer
from meterline.operators import prefix
from meterline.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_NO_ID = -(2**63)


def escaped(text: Column) -> Column:
    """Text without the sequence that opens a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role on one line, reversibly."""
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _tokenized(nodes: DataFrame, vocabulary_path: str | None) -> DataFrame:
    """Token ids of each formatted turn; ``loss_start`` and ``loss_end`` bound the learned ones."""
    vocabulary = nodes.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary_path, VOCABULARY_FILE))

    def start():
        encode = WordTokenizer(vocabulary.value, 100_000).encode

        def work(batch):
            ids, sizes, loss = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                head, body, tail = encode(f"{START}{role}\n"), encode(text), encode(f"{END}\n")
                ids += [head, body, tail]
                sizes.append((len(head) + len(body) + len(tail)) // 4)
                learned = role == LEARNED_ROLE
                loss.append((len(head) // 4, (len(head) + learned * len(body)) // 4))
            return [
                *[batch.column(c) for c in ("node", "conv", "n")],
                lists_of(b"".join(ids), sizes, 4, pa.int32()),
                *[pa.array([pair[i] for pair in loss], pa.int32()) for i in (0, 1)],
            ]

        return work

    schema = "node string, conv long, n int, ids array<int>, loss_start int, loss_end int"
    return map_rows(nodes.select("node", "conv", "n", "role", "text"), start, schema)


def format_trees(conversations: DataFrame, vocabulary_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Lay out ``conversations`` (conv_id, turn, role, text) as token trees.

    Returns the turns and the paths, both stored:

    * turns: ``tree``, ``start`` (place of the first token in the tree's
      layout), ``position`` (of that token in its conversation), ``ids``,
      ``loss_start`` and ``loss_end`` (the learned ones among them), ``attends``
      (earlier intervals ``start``, ``end`` of the layout) and ``node``;
    * paths: ``conv_id``, ``n`` (from 1) and ``node``, the turns of each conversation.

    Turns run by ``turn``, nulls first, then by role and text; repeated rows are
    turns of their own. Null roles and texts count as empty. Rows without
    ``conv_id`` form one conversation, whose id stays null. Other columns are
    left out.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv"),
        "turn",
        _role(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    ).withColumn("n", F.row_number().over(order))
    # Turns up to n are told apart by sums of two hashes of each turn and its number.
    so_far = Window.partitionBy("conv").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [
        F.sum(F.xxhash64(F.lit(seed), "n", "role", "text").cast("decimal(38,0)")).over(so_far).cast("string")
        for seed in (1, 2)
    ]
    turns = materialize(turns.withColumn("node", F.concat_ws(":", "n", *sums)), "chat_turns")
    owners = materialize(turns.groupBy("node").agg(F.min("conv").alias("owner")), "chat_owners")
    owned = materialize(turns.select("conv", "n", "node").join(owners, "node"), "chat_owned")
    own = owned.where("conv = owner").select("conv", "n")
    nodes = materialize(_tokenized(turns.join(own, ["conv", "n"]), vocabulary_path), "chat_nodes")

    earlier = Window.partitionBy("conv").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    sizes = nodes.select("node", F.size("ids").alias("size"))
    steps = materialize(
        owned.join(sizes, "node").withColumn("position", F.coalesce(F.sum("size").over(earlier), F.lit(0))), "chat_steps"
    )
    # A path is a few stretches, each of one owner's turns.
    stretches = materialize(
        steps.groupBy("conv", "owner").agg(
            F.min("position").alias("from"), F.max(F.col("position") + F.col("size")).alias("until")
        ),
        "chat_stretches",
    )
    ends = (
        stretches.groupBy("conv")
        .agg(F.array_sort(F.collect_list(F.struct("from", "owner", "until"))).alias("path"))
        .where(F.element_at("path", -1)["owner"] == F.col("conv"))
        .select(
            "conv",
            F.col("path")[0]["owner"].alias("tree"),
            F.transform("path", lambda s: F.struct((-s["from"]).alias("leaves"), s["owner"].alias("owner"))).alias("place"),
            F.element_at("path", -1)["from"].alias("from"),
            (F.element_at("path", -1)["until"] - F.element_at("path", -1)["from"]).alias("size"),
        )
    )
    laid = materialize(
        prefix.before(ends, ["place"], {"start": (F.sum, "size")}, keys=["tree"], name="chat_order").select(
            "conv", "tree", "from", "start"
        ),
        "chat_layout",
    )
    above = (
        stretches.where("conv <> owner")
        .join(laid.select(F.col("conv").alias("owner"), F.col("start").alias("at")), "owner")
        .groupBy("conv")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("from", F.col("at").alias("start"), (F.col("at") + F.col("until") - F.col("from")).alias("end")))
            ).alias("above")
        )
    )
    layout = materialize(laid.join(above, "conv", "left"), "chat_layout")
    position = steps.where("conv = owner").select("node", "position")
    begin = F.col("start") + F.col("position") - F.col("from")
    before = F.transform(F.coalesce("above", F.array()), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    inside = F.when(begin > F.col("start"), F.array(F.struct("start", begin.alias("end")))).otherwise(F.array())
    placed = nodes.join(position, "node").join(layout, "conv")
    tree = F.nullif(F.col("tree"), F.lit(_NO_ID))
    return (
        materialize(
            placed.select(
                tree.alias("tree"), begin.alias("start"), "position", "ids", "loss_start", "loss_end",
                F.concat(before, inside).alias("attends"), "node",
            ),
            "chat_trees",
        ),
        steps.select(F.nullif(F.col("conv"), F.lit(_NO_ID)).alias("conv_id"), "n", "node"),
    )


def read_back(turns: DataFrame, paths: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """The conversations in a layout, from its tokens: ``conv_id``, ``n``, ``role``, ``text``, ``learned``, ``formatted``.

    ``learned`` is the text under the loss mask. Each turn is decoded once,
    however many conversations share it.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary_path, VOCABULARY_FILE))

    def start():
        decode = WordTokenizer(vocabulary.value).tokenizer.decode

        def work(batch):
            ids, bounds = batch.column("ids").to_pylist(), [batch.column(c).to_pylist() for c in ("loss_start", "loss_end")]
            return [
                batch.column("node"),
                pa.array([decode(i, skip_special_tokens=False) for i in ids], pa.string()),
                pa.array([decode(i[a:b], skip_special_tokens=False) for i, a, b in zip(ids, *bounds)], pa.string()),
            ]

        return work

    texts = map_rows(
        turns.select("node", "ids", "loss_start", "loss_end"), start, "node string, formatted string, learned string"
    )
    parts = [F.regexp_extract("formatted", r"(?s)^<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n$", i) for i in (1, 2)]
    role = F.replace(F.replace(parts[0], F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    parsed = texts.select(
        "node", unescaped(role).alias("role"), unescaped(parts[1]).alias("text"), unescaped(F.col("learned")).alias("learned"),
        "formatted",
    )
    return paths.join(materialize(parsed, "chat_texts"), "node").select("conv_id", "n", "role", "text", "learned", "formatted")
