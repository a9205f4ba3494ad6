"""Exact ranked search of a corpus by shared terms, over a length-stratified index.

A document's score for a query sums, over the query's terms, the term's weight
(rare terms weigh more) times an impact that grows with the term's frequency
``tf`` in the document and falls with the document's length normaliser ``m``.
Documents of equal ``m`` form a stratum.  Inside it a term's impact depends on
``tf`` alone, so postings are listed by term and ``tf`` and each list's impact
is computed once.

The highest ``tf`` of each term also bounds what any document of a stratum can
score for a query.  A query first visits the strata with the highest bounds.
Its k-th best score there is a floor, and of the other strata it visits only
those whose bound reaches the floor.  The result is the same as if all were
visited.  Large strata are kept in slices, so none is ever in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import read_documents, stage

#: Documents in a slice of a stratum.
SLICE = 1024
#: Queries searched for at a time: what tasks hold of the queries does not grow with their number.
QUERIES = 500
#: Strata with high bounds that a query visits first.
FIRST_VISITS = 16
#: Texts tallied at a time.
TEXTS = 500

#: Letters, digits and all bytes of longer characters belong to terms; only A-Z change case.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Stands for the text as a whole among its terms; its tf is the number of terms.
WHOLE = ""


def count_terms(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``number`` (one per row), ``n`` (terms with repeats) and a row per distinct ``term`` with its ``tf``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(start, TEXTS)
                sizes, ends, terms, counts = [], [0], [], []
                for text in batch["text"].cast(pa.large_binary()):
                    found = (text.as_py() or b"").translate(_FOLD).split()
                    tallied = Counter(found)
                    terms.append(WHOLE.encode())
                    terms.extend(tallied)
                    counts.append(len(found))
                    counts.extend(tallied.values())
                    sizes.append(len(found))
                    ends.append(len(terms))
                pairs = pa.StructArray.from_arrays([pa.array(terms, pa.string()), pa.array(counts, pa.int64())], ["term", "tf"])
                yield pa.RecordBatch.from_arrays(
                    [batch[key], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                    [key, "n", "terms"])

    schema = f"`{key}` {texts.schema[key].dataType.simpleString()}, n long, terms array<struct<term: string, tf: long>>"
    counted = texts.select(key, "text").mapInArrow(tally, schema).where("n > 0")
    return counted.withColumn("number", F.monotonically_increasing_id()).select(key, "number", "n", F.inline("terms"))


def impact(tf, m):
    """How much a term counts that occurs ``tf`` times in a document of normaliser ``m``; below a million."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


def build_index(postings: DataFrame, documents: int, terms: int) -> DataFrame:
    """The stratified index of ``postings`` from a corpus of so many documents and terms: one row per slice.

    Each slice has its ``docs``, and posting lists by ``terms`` and ``tfs``:
    list k holds the places (``at``) from ``ends[k - 1]`` to ``ends[k]``.
    """
    m = F.expr(f"CAST(75 + (25 * n * {documents}L) DIV {max(terms, 1)}L AS long)")
    # Written out, the few sizes are known to be small, and no posting has to move to meet its stratum's.
    sizes = stage(postings.where(F.col("term") == WHOLE).groupBy(m.alias("m"))
                  .agg(F.ceil(F.count(F.lit(1)) / SLICE).alias("slices")), "stratum_sizes")
    dealt = (postings.where(F.col("term") != WHOLE).select("doc_id", "number", "term", "tf", m.alias("m")).join(sizes, "m")
             .withColumn("slice", F.pmod(F.xxhash64("number"), "slices")).drop("slices"))
    id_type = postings.schema["doc_id"].dataType.simpleString()

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        terms = table["term"].combine_chunks().dictionary_encode()
        codes, tfs = terms.indices.to_numpy(), table["tf"].to_numpy()
        _, first, at = np.unique(table["number"].to_numpy(), return_index=True, return_inverse=True)
        order = np.lexsort((at, tfs, codes))
        codes, tfs = codes[order], tfs[order]
        heads = np.flatnonzero((np.diff(codes, prepend=-1) != 0) | (np.diff(tfs, prepend=-1) != 0))
        columns = {"docs": table["doc_id"].combine_chunks().take(pa.array(first)), "terms": terms.dictionary.take(pa.array(codes[heads])),
                   "tfs": pa.array(tfs[heads]), "ends": pa.array(np.append(heads[1:], len(codes)), pa.int32()),
                   "at": pa.array(at[order], pa.int32())}
        lists = {name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for name, values in columns.items()}
        return pa.table({"m": table["m"][:1], "slice": table["slice"][:1], **lists})

    return dealt.groupBy("m", "slice").applyInArrow(
        build, f"m long, slice long, docs array<{id_type}>, terms array<string>, tfs array<long>, ends array<int>, at array<int>")


class Queries:
    """Terms and weights of some queries, to be looked up from posting lists."""

    def __init__(self, rows: list):
        self.numbers = np.array(sorted({r.query for r in rows}), np.int64)
        place = {q: k for k, q in enumerate(self.numbers.tolist())}
        self.of_term: dict[str, list[tuple[int, int]]] = {}
        totals = np.zeros(len(place))
        for r in rows:
            self.of_term.setdefault(r.term, []).append((place[r.query], r.weight))
            totals[place[r.query]] += r.weight
        # Sums below 2^53 are exact in doubles, which multiply faster; a query of very many terms needs integers.
        self.kind = np.float64 if totals.max(initial=0) * 10**6 < 2**53 else np.int64

    def weights(self, terms: list[str]) -> np.ndarray:
        """A row per term and a column per query."""
        table = np.zeros((len(terms), len(self.numbers)), self.kind)
        for row, term in enumerate(terms):
            for column, weight in self.of_term.get(term, ()):
                table[row, column] = weight
        return table


def _lists(row: dict) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct terms of a slice, each posting list's term among them, and its impact."""
    terms = row["terms"].values.dictionary_encode()
    return terms.dictionary.to_pylist(), terms.indices.to_numpy(), impact(row["tfs"].values.to_numpy(), row["m"].as_py())


def bounds(index: DataFrame, queries: Queries) -> DataFrame:
    """The most that a document of each slice can score for each ``query``, where that is above 0."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                terms, of_list, impacts = _lists({name: batch[name][k] for name in batch.schema.names})
                highest = np.zeros(len(terms), queries.kind)
                np.maximum.at(highest, of_list, impacts.astype(queries.kind))
                most = highest @ queries.weights(terms)
                some = np.flatnonzero(most > 0)
                yield pa.RecordBatch.from_pydict({
                    "m": pa.array([batch["m"][k].as_py()] * len(some), pa.int64()),
                    "slice": pa.array([batch["slice"][k].as_py()] * len(some), pa.int64()),
                    "query": pa.array(queries.numbers[some]), "bound": pa.array(most[some].astype(np.int64))})

    return index.select("m", "slice", "terms", "tfs").mapInArrow(bound, "m long, slice long, query long, bound long")


def visit(index: DataFrame, visits: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The k best documents of each slice for each query that visits it, if they reach the query's ``floor``."""
    asked = visits.groupBy("m", "slice").agg(F.collect_list(F.struct("query", "floor")).alias("asked"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch[name][row] for name in batch.schema.names}
                terms, of_list, impacts = _lists(one)
                sizes = np.diff(one["ends"].values.to_numpy(), prepend=0)
                ids = one["docs"].values
                table = np.zeros((len(ids), len(terms)), queries.kind)
                table[one["at"].values.to_numpy(), np.repeat(of_list, sizes)] = np.repeat(impacts, sizes)
                visitors = one["asked"].values
                numbers, floors = visitors.field("query").to_numpy(), visitors.field("floor").to_numpy()
                columns = np.searchsorted(queries.numbers, numbers)
                scores = (table @ queries.weights(terms)[:, columns]).astype(np.int64)
                ranks = pc.rank(ids, null_placement="at_end", tiebreaker="first").to_numpy()
                docs, owners = [], []
                for column, floor in enumerate(floors):
                    good = np.flatnonzero(scores[:, column] >= max(floor, 1))
                    best = good[np.lexsort((ranks[good], -scores[good, column]))[:k]]
                    docs.append(best)
                    owners.append(np.full(len(best), column))
                docs, owners = np.concatenate(docs), np.concatenate(owners)
                yield pa.RecordBatch.from_pydict({"query": pa.array(numbers[owners]), "doc_id": ids.take(pa.array(docs)),
                                                  "score": pa.array(scores[docs, owners])})

    id_type = index.schema["docs"].dataType.elementType.simpleString()
    return index.join(asked, ["m", "slice"]).mapInArrow(score, f"query long, doc_id {id_type}, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: item_id, rank, doc_id, score.

    ``queries`` has item_id and text.  Equal scores are ranked by doc_id, null
    last.  Rows that share a doc_id are ranked one by one.  Queries equal in
    item_id and text are one; those equal in item_id alone are each ranked.  A
    null or empty text has no terms, so it neither finds nor is found.
    """
    texts = queries.select("item_id", "text").distinct()
    asked = stage(count_terms(texts, "item_id").withColumnRenamed("number", "query"), "query_terms")
    vocabulary = asked.select("term").distinct()
    # Terms that no query has cannot score, so they are left out before anything is shuffled.
    postings = stage(count_terms(documents, "doc_id").join(vocabulary, "term", "left_semi"), "postings")
    total = postings.where(F.col("term") == WHOLE).agg(F.count(F.lit(1)).alias("documents"), F.sum("tf").alias("terms")).first()
    index = stage(build_index(postings, total.documents, total.terms or 0), "stratified_index")
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total.documents) + 2) / (2 * F.col("df") + 1)))
    weighted = stage(asked.where(F.col("term") != WHOLE).join(frequency, "term").select(
        "query", "term", (weight * F.col("tf")).cast("long").alias("weight")).where("weight > 0"), "query_weights")
    rounds = -(-weighted.select("query").distinct().count() // QUERIES)
    found = None
    for number in range(rounds):
        some = Queries(weighted.where(F.pmod(F.xxhash64("query"), F.lit(rounds)) == number).collect())
        bounded = stage(bounds(index, some), "bounds")
        group = F.pmod(F.xxhash64("m", "slice"), F.lit(FIRST_VISITS))
        first = bounded.groupBy("query", group.alias("g")).agg(F.max(F.struct("bound", "m", "slice")).alias("v")).select("query", "v.*")
        early = stage(visit(index, first.withColumn("floor", F.lit(1).cast("long")), some, k), "early_results")
        floors = _best(early, k).where(F.col("rank") == k).select("query", F.col("score").alias("floor"))
        later = (bounded.join(first, ["query", "m", "slice"], "left_anti").join(floors, "query", "left")
                 .withColumn("floor", F.coalesce("floor", F.lit(1).cast("long"))).where("bound >= floor"))
        part = stage(_best(early.unionByName(visit(index, later, some, k)), k), "ranked")
        found = part if found is None else found.unionByName(part)
    names = asked.where(F.col("term") == WHOLE).select("query", "item_id")
    if found is None:
        found = postings.limit(0).selectExpr("number AS query", "doc_id", "n AS score", "CAST(tf AS int) AS rank")
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents under ``root`` for each benchmark item."""
    return rank_documents(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
