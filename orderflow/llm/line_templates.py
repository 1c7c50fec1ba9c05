"""Drop lines that recur across documents, found as log templates in a fixed-depth tree.

A line is led to a leaf by its number of tokens and its first tokens; tokens with
digits count as variable. Within a leaf, the template that stands in most documents
takes in those that agree with it in most places, then the next one of the others
does, until none joins another. What is left constant must be words for the most
part: rows of numbers are different data and recur only if they are equal. Of a
template that stands in several documents, the document with the smallest id keeps
its lines and the others lose theirs, so one copy of a text stays. Lines of a few
tokens are compared as they are and go if they stand in more documents than chance
explains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.texts import broadcast_if_small, read_table, save, saved

MIN_TOKENS = 6     # shorter lines also recur by chance
MIN_WORDS = 4      # constant words of a template with variable places, and half of its tokens at least
SHORT_DOCUMENTS = 5  # documents that a short line must stand in to go
CHANCE = 10        # times as many as words in random order would give
LEADING = 3        # tokens that lead to a leaf, after the token count
SIMILARITY = 0.7   # share of places that must agree with the leaf's template
VARIABLE = "<*>"
DIGIT = re.compile("[0-9]")
LETTER = re.compile(r"[^\W\d_]")


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _tells(constant: list[str], size: int) -> bool:
    """Whether the constant tokens of a template of ``size`` tokens hold enough words."""
    return sum(1 for t in constant if LETTER.search(t)) >= max(MIN_WORDS, size / 2)


def _parse(batches):
    """Leaf and template of each line; lines that are only compared as they are have no leaf."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            docs, numbers, leaves, hashes, templates, sizes = [], [], [], [], [], []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                for number, line in enumerate((text or "").split("\n")):
                    tokens = line.split()
                    if not tokens:
                        continue
                    leaf = len(tokens) >= MIN_TOKENS
                    if leaf and DIGIT.search(line):
                        leaf = _tells([t for t in tokens if not DIGIT.search(t)], len(tokens))
                        if leaf:
                            tokens = [VARIABLE if DIGIT.search(t) else t for t in tokens]
                    template = " ".join(tokens)
                    docs.append(doc)
                    numbers.append(number)
                    leaves.append(_hash(f"{len(tokens)} " + " ".join(tokens[:LEADING])) if leaf else None)
                    hashes.append(_hash(template))
                    templates.append(template if leaf or len(tokens) < MIN_TOKENS else None)
                    sizes.append(len(tokens))
            yield pa.record_batch(
                [pa.array(docs, pa.int64()), pa.array(numbers, pa.int32()), pa.array(leaves, pa.int64()),
                 pa.array(hashes, pa.int64()), pa.array(templates, pa.string()), pa.array(sizes, pa.int32())],
                names=["doc_id", "line", "leaf", "template", "tokens", "size"])


def join_templates(templates: list[tuple[int, list[str]]]) -> list[tuple[int, int]]:
    """(template, general) of the templates of one leaf that join another; the most frequent come first.

    Templates that agree in enough places have an equal piece if they are cut into one
    piece more than places may differ, so a template is compared with those only.
    """
    size = len(templates[0][1])
    differ = int((1 - SIMILARITY) * size + 1e-9)
    cuts = [LEADING + (size - LEADING) * i // (differ + 1) for i in range(differ + 2)]

    def pieces(tokens):
        return [(a, *tokens[a:b]) for a, b in zip(cuts, cuts[1:])]

    holders, joined = defaultdict(list), {}
    for i, (_, tokens) in enumerate(templates):
        for piece in pieces(tokens):
            holders[piece].append(i)
    for i, (name, lead) in enumerate(templates):
        if i in joined:
            continue
        tried = set()
        for piece in pieces(lead):
            others = holders[piece] = [j for j in holders[piece] if j > i and j not in joined]
            for j in others:
                if j in tried:
                    continue
                tried.add(j)
                same = [a for a, b in zip(lead, templates[j][1]) if a == b]
                if len(same) >= size - differ and _tells([t for t in same if t != VARIABLE], size):
                    joined[j] = name
    return [(templates[j][0], general) for j, general in joined.items()]


def _join_leaves(batches):
    """``join_templates`` for each leaf; rows arrive sorted by leaf."""
    def solved(rows):
        found = join_templates(rows) if len(rows) > 1 else []
        return pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)],
                               names=["template", "general"])

    leaf, rows = None, []
    for batch in batches:
        for at, template, tokens in zip(*(c.to_pylist() for c in batch.columns)):
            if at != leaf:
                yield solved(rows)
                leaf, rows = at, []
            # Leaves are hashes: should two fall together, lines of another length stay apart.
            tokens = tokens.split(" ")
            if not rows or len(tokens) == len(rows[0][1]):
                rows.append((template, tokens))
    yield solved(rows)


def _generalised(lines: DataFrame) -> DataFrame:
    """``template`` and ``general``: templates that join a more frequent one of their leaf."""
    lines = lines.where("leaf is not null")
    several = save(
        lines.groupBy("leaf").agg(F.min("template").alias("a"), F.max("template").alias("b"),
                                  F.min("doc_id").alias("c"), F.max("doc_id").alias("d"))
        .where("a <> b and c <> d").select("leaf"), "shared-leaves")
    templates = save(
        lines.join(broadcast_if_small(several), "leaf").groupBy("leaf", "template")
        .agg(F.count_distinct("doc_id").alias("n"), F.first("tokens").alias("tokens")), "leaf-templates")
    return save(templates.repartition("leaf").sortWithinPartitions("leaf", F.desc("n"), "template")
                .select("leaf", "template", "tokens")
                .mapInArrow(_join_leaves, "template long, general long"), "generalised")


def _short_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``template`` and ``first``: short lines in more documents than chance explains.

    Chance is how often the words of a line would make up a short line if words came in
    random order, each as often as in all texts.
    """
    short = lines.where(F.col("size") < MIN_TOKENS)
    frequent = save(
        short.groupBy("template").agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first"),
                                      F.first("tokens").alias("tokens"))
        .where(F.col("n") >= SHORT_DOCUMENTS), "frequent-short-lines")
    words = frequent.select("template", "n", "first", F.explode(F.split("tokens", " ")).alias("word"))
    known = save(words.select(F.col("word").alias("known")).distinct(), "short-line-words")
    counts = save(
        documents.select(F.explode(F.split("text", r"\s+")).alias("word")).where("word <> ''")
        .join(broadcast_if_small(known), F.col("word") == F.col("known"), "left")
        .groupBy("known").agg(F.count("*").alias("times")), "word-counts")
    total = counts.agg(F.sum("times")).first()[0] or 1
    chance = F.lit(short.count()) * F.exp(F.sum(F.log(F.coalesce("times", F.lit(1)) / F.lit(total))))
    return (words.join(broadcast_if_small(counts), F.col("word") == F.col("known"), "left")
            .groupBy("template", "n", "first").agg(chance.alias("chance"))
            .where(F.col("n") > CHANCE * F.col("chance")).select("template", "first"))


def recurring_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``dropped``: numbers (from 0) of the lines that an earlier document holds too."""
    with saved(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _parse, "doc_id long, line int, leaf long, template long, tokens string, size int"), "lines") as lines:
        named = (lines.select("doc_id", "line", "template", "size")
                 .join(broadcast_if_small(_generalised(lines)), "template", "left")
                 .select("doc_id", "line", "size", F.coalesce("general", "template").alias("template")))
        shared = save(named.where(F.col("size") >= MIN_TOKENS).groupBy("template").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                      .where("first <> last").select("template", "first")
                      .unionByName(_short_lines(documents, lines)), "shared-templates")
        return save(named.join(broadcast_if_small(shared), "template").where("doc_id <> first")
                    .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")), "dropped-lines")


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """The documents without lines that recur across documents, and ``n_dropped``, how many went.

    Lines end with a line feed. Documents without such lines, null and empty texts
    stay as they are; a document may be left with an empty text. ``n_chars``, if
    there, follows the new text. Rows that repeat an id count as one document.
    """
    dropped = recurring_lines(documents).withColumnsRenamed(
        {"doc_id": "_doc", "dropped": "_dropped"})
    joined = documents.join(broadcast_if_small(dropped), documents["doc_id"] == F.col("_doc"), "left")
    lines = F.col("_lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    # Lines as a column of their own: they are split once, not once per kept line.
    cut = (joined.withColumn("_lines", F.when(F.col("_dropped").isNotNull(), F.split("text", "\n")))
           .withColumn("_left", F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")))
    text = F.coalesce("_left", documents["text"])
    columns = {"text": text, "n_chars": F.when(F.col("_left").isNull(), F.col("n_chars")).otherwise(F.length("_left"))
               if "n_chars" in documents.columns else None}
    return cut.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in documents.columns],
                      F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring lines, and the number of lines dropped."""
    cut = drop_recurring_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_dropped", "text")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut recurring lines; a document goes if earlier documents hold all of its text.

    Other columns than ``text`` and ``n_chars`` pass through unchanged, whatever their names.
    """
    own = [c for c in docs.columns if c in ("doc_id", "text", "n_chars")]
    others = [c for c in docs.columns if c not in own]
    cut = drop_recurring_lines(docs.select(*own, F.struct(*others).alias("others")))
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    return cut.where(~F.coalesce(emptied, F.lit(False))).select(
        *[F.col(c) if c in own else F.col("others")[c].alias(c) for c in docs.columns])
