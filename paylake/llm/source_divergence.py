"""How far the sources of a language drift apart in the terms they use.

Every (language, source) group has a smoothed share for each term of its language.
The divergence of a group from another, its peer, adds up ``(p - q)**2 / q`` over all
terms, most of which neither group may use. Term pairs of two groups are never
listed: a slice of the term-major index holds, per term, the groups that use it, and
each group scatters its own terms through those lists into one dense row with a place
per peer, as a sparse matrix product does row by row. The rows start from what the
shares of unused terms give, and every scattered value corrects that baseline.
All arithmetic is in whole numbers, so results do not depend on how work was split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.tables import prepare_text_session, read_table, written
from paylake.llm.text_batches import document_groups

# Shares are counted in billionths.
SHARE_UNITS = 1_000_000_000
# Documents of a language that must hold a term for it to be kept.
MIN_DOCUMENTS = 3
TERM_RANKS = 200
# Text bytes whose terms are counted together before they are handed to Spark.
COUNT_BYTES = 1 << 23
# Entries of the term-major index that one task holds at a time, about.
SLICE_ENTRIES = 1_000_000

_NOT_A_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_GROUP = ["lang", "source"]
_COUNTS = "lang string, source string, term string, uses long, documents long"


def _counted(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Uses of each term and documents that hold it, per group; an empty term stands for the group itself."""
    table = pa.Table.from_batches(batches).combine_chunks()
    text = pc.cast(table["text"].combine_chunks(), pa.large_string())
    words = pc.split_pattern_regex(pc.ascii_lower(text), _NOT_A_TERM)
    document = pc.list_parent_indices(words).to_numpy()
    words = pc.list_flatten(words).dictionary_encode()
    terms, term = words.dictionary, words.indices.to_numpy().astype(np.int64)
    empty = pc.index(terms, pa.scalar("", pa.large_string())).as_py()
    if empty < 0:
        empty, terms = len(terms), pa.concat_arrays([terms, pa.array([""], pa.large_string())])
    used = term != empty
    # One sorted code for each document and term, then one for each group and term.
    codes, uses = _sums(document[used] * len(terms) + term[used], np.ones(np.count_nonzero(used), np.int64))
    document, term = np.divmod(codes, len(terms))
    groups = table.select(_GROUP).append_column("row", pa.array(np.arange(len(table)))).group_by(_GROUP).aggregate([("row", "list")])
    rows = groups["row_list"].combine_chunks()
    group = np.empty(len(table), np.int64)
    group[pc.list_flatten(rows).to_numpy()] = pc.list_parent_indices(rows).to_numpy()
    codes = np.concatenate([group[document] * len(terms) + term, np.arange(len(groups)) * len(terms) + empty])
    marks = np.zeros(len(groups), np.int64)
    _, documents = _sums(codes, np.concatenate([np.ones(len(uses), np.int64), marks]))
    codes, uses = _sums(codes, np.concatenate([uses, marks]))
    group, term = np.divmod(codes, len(terms))
    names = [groups[name].combine_chunks().take(pa.array(group)) for name in _GROUP]
    terms = terms.take(pa.array(term)).cast(pa.string())
    return pa.RecordBatch.from_arrays([*names, terms, pa.array(uses), pa.array(documents)], [*_GROUP, "term", "uses", "documents"])


def _sums(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, in order, with the sum of its values."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        for begin, end, text, _ in document_groups(batch.column("text"), COUNT_BYTES):
            if waiting and size + len(text) > COUNT_BYTES:
                yield _counted(waiting)
                waiting, size = [], 0
            waiting.append(batch.slice(begin, end - begin))
            size += len(text)
    if waiting:
        yield _counted(waiting)


def kept_terms(documents: DataFrame) -> DataFrame:
    """Uses of every kept term per language and source, and in the whole language.

    Terms are runs of letters A to Z, lower-cased, and of characters beyond ASCII,
    unchanged. NULL texts, languages and sources count as empty ones. One row of each
    term of a language is ``leading``. Every group also has a row with an empty term
    and no uses.
    """
    prepare_text_session(documents.sparkSession)
    known = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*_GROUP, "text")])
    # Counts come summed over megabytes of text; once they are dealt by term, no later step moves them again.
    found = known.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    counts = found.groupBy(*_GROUP, "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")
    known = counts.withColumns(
        {
            "lang_uses": F.sum("uses").over(of_term),
            "lang_documents": F.sum("documents").over(of_term),
            "leading": F.col("source") == F.min("source").over(of_term),
        }
    )
    return known.where((F.col("term") == "") | (F.col("lang_documents") >= MIN_DOCUMENTS)).drop("documents", "lang_documents")


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(billion * (uses + 1) / (total + terms))``, exactly."""
    above = (uses + 1).cast("decimal(20,0)") * F.lit(SHARE_UNITS).cast("decimal(10,0)")
    return F.call_function("div", above, (total + terms).cast("decimal(20,0)")) + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)**2 / q)``; shares are at most a billion and one, so nothing overflows."""
    return (p - q) ** 2 // q


def divergence_rows(group: np.ndarray, term: np.ndarray, share: np.ndarray, unused: np.ndarray, terms: int) -> np.ndarray:
    """Divergence of every group from every peer over the ``terms`` terms of a slice.

    Entry ``i`` of the index says that ``group[i]`` uses ``term[i]`` with ``share[i]``;
    ``unused`` is each group's share for terms that it does not use.
    """
    by_term = np.argsort(term, kind="stable")
    peer, peer_share = group[by_term], share[by_term]
    starts = np.searchsorted(term[by_term], np.arange(terms + 1))
    by_group = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[by_group], np.arange(len(unused) + 1))
    nothing = _excess(unused[:, None], unused[None, :])
    result = nothing * terms
    for g in range(len(unused)):
        mine = by_group[edges[g] : edges[g + 1]]
        # Equal shares differ from a peer's baseline by the same amount, so each is worked out once.
        values, times = np.unique(share[mine], return_counts=True)
        for value, count in zip(values, times):
            result[g] += count * (_excess(value, unused) - nothing[g])
            result[:, g] += count * (_excess(unused, value) - nothing[:, g])
    for g in range(len(unused)):
        mine = by_group[edges[g] : edges[g + 1]]
        first, sizes = starts[term[mine]], starts[term[mine] + 1] - starts[term[mine]]
        # Places in the index of all groups that share a term with this one.
        places = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        p, h, q = np.repeat(share[mine], sizes), peer[places], peer_share[places]
        both = _excess(p, q) - _excess(p, unused[h]) - _excess(unused[g], q) + nothing[g, h]
        np.add.at(result[g], h, both)
    return result


def _slice_rows(index: pa.Table, peers: pa.Table) -> pa.Table:
    """Divergences between all groups of a language over one slice of its terms."""
    peers = peers.sort_by("source")
    sources = peers["source"].combine_chunks()
    group = pc.index_in(index["source"].combine_chunks(), value_set=sources).to_numpy(zero_copy_only=False).astype(np.int64)
    terms = index["term"].combine_chunks().dictionary_encode()
    found = divergence_rows(
        group, terms.indices.to_numpy(zero_copy_only=False).astype(np.int64), index["share"].to_numpy(),
        peers["unused"].to_numpy(), len(terms.dictionary),
    )
    row, item = np.divmod(np.arange(found.size), len(sources))
    other = np.flatnonzero(row != item)
    lang = pa.array([peers["lang"][0].as_py()] * len(other), pa.string())
    pairs = [sources.take(pa.array(side[other])) for side in (row, item)]
    return pa.table([lang, *pairs, pa.array(found.ravel()[other])], names=["lang", "source", "item", "value"])


def source_divergence(documents: DataFrame, term_ranks: int = TERM_RANKS) -> DataFrame:
    """How each (language, source) group differs from its peers and from its language.

    Part ``pair`` has a row per other source of the language, valued by the divergence
    over all kept terms. Part ``term`` has the terms that the group uses more than its
    language does, at most ``term_ranks`` of them. Ranks go by value, largest first,
    then by item. Kept terms occur in three or more documents of the language; where
    there are none, pairs have the value 0. Groups whose texts are empty or NULL are
    groups like others. Further columns are ignored; an empty table gives no rows.
    """
    counts = written(kept_terms(documents), "term-counts")
    used = F.col("term") != ""
    groups = counts.groupBy(*_GROUP).agg(
        F.sum("uses").alias("total"), F.count_if(used).alias("entries"), F.count_if(used & F.col("leading")).alias("leading")
    )
    of_lang = Window.partitionBy("lang")
    groups = groups.withColumns({"lang_total": F.sum("total").over(of_lang), "terms": F.sum("leading").over(of_lang)}).drop("leading")
    # One row per group, read by both parts below.
    groups = written(groups, "source-groups")
    shares = counts.where(used).join(groups, _GROUP).select(
        *_GROUP, "term",
        _share(F.col("uses"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )

    entries = groups.agg(F.sum("entries")).first()[0] or 0
    slices = int(entries // SLICE_ENTRIES) + 1
    index = shares.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))
    # A language without terms has divisor 0 and no share; its groups still meet, at value 0.
    unused = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    peers = groups.select(*_GROUP, unused.alias("unused"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    pairs = (
        index.select(*_GROUP, "term", "share", "slice").groupBy("lang", "slice")
        .cogroup(peers.groupBy("lang", "slice"))
        .applyInArrow(_slice_rows, "lang string, source string, item string, value long")
        .groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    )
    gap = F.col("share") - F.col("lang_share")
    value = F.call_function("div", gap * gap, F.col("lang_share"))
    own = shares.where(gap > 0).select(*_GROUP, F.col("term").alias("item"), value.alias("value"))

    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select(*_GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(own, "term").where(F.col("rank") <= term_ranks))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set each source apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
