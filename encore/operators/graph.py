"""Listening graphs: song-to-song transitions, PageRank and artist components.

Transitions come from a window over each session ordered by position;
sessions are short, so the window partitions are small and skew-free.

PageRank and connected components iterate joins and aggregates until they
converge.  Each iteration's result is cut from its lineage with
``checkpoint()`` (reliable, under ``spark.checkpoint.dir``), so a lost
executor recomputes at most one iteration and plans stay small: a PageRank
step reads the previous ranks twice, so without the cut the plan would
double with every iteration (persisting alone does not shorten it).  The edge
list is hash-partitioned by source once and persisted, so iterations shuffle
only the per-node messages.  Only the convergence figure (one number per
iteration) reaches the Spark driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.plays import filter_plays
from encore.session import checkpoint_root


def song_transitions(events: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """Counts of (song, artist) -> next (song, artist) within sessions.

    Plays are ordered by ``itemInSession`` within ``sessionId``; a repeated
    item counts once, and plays without a session or position are left out.
    With ``numbers`` (an ``id`` for each ``pair`` of song and artist), the songs
    are ``src`` and ``dst`` by number, and their texts are not moved with the steps.
    """
    plays = filter_plays(events).where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
    items = plays.select("sessionId", "itemInSession", F.struct("song", "artist").alias("p")).repartition("sessionId").groupBy(
        "sessionId", "itemInSession").agg(F.min("p").alias("p"))
    if numbers is not None:
        items = items.join(numbers.toDF("p", "id"), "p").select("sessionId", "itemInSession", F.col("id").alias("p"))
    w = Window.partitionBy("sessionId").orderBy("itemInSession")
    steps = items.select(F.col("p").alias("src"), F.lead("p").over(w).alias("dst")).where(F.col("dst").isNotNull())
    ends = ["src", "dst"] if numbers is not None else [
        F.col("src.song").alias("from_song"), F.col("src.artist").alias("from_artist"),
        F.col("dst.song").alias("to_song"), F.col("dst.artist").alias("to_artist"),
    ]
    return steps.groupBy(*ends).agg(F.count(F.lit(1)).alias("transitions"))


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 1000) -> DataFrame:
    """PageRank of ``nodes`` (column ``id``) over weighted ``edges`` (``src``, ``dst``, ``w``).

    A node passes its rank along its out-edges in proportion to their
    weights; nodes without out-edges spread theirs evenly; teleport is
    uniform; ranks sum to 1.  Iterates until the summed absolute change is
    below ``tol``, and raises if ``max_iter`` iterations are not enough.
    """
    nodes = _checkpointed(nodes.select("id").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
        .repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    )
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = _checkpointed(
        nodes.join(has_out, "id", "left").select("id", F.lit(1.0 / n).alias("rank"),
                                                 F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    base = (1.0 - damping) / n
    try:
        for _ in range(max_iter):
            contrib = (
                links.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("c"))
            )
            new = _checkpointed(ranks.join(contrib, "id", "left").select(
                "id",
                (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
                "has_out",
                F.col("rank").alias("old"),
            ))
            # One pass gives both the convergence figure and the next dangling mass.
            change, dangling = new.agg(
                F.sum(F.abs(F.col("rank") - F.col("old"))),
                F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
            ).first()
            ranks = new.drop("old")
            if change < tol:
                break
        else:
            raise RuntimeError(f"PageRank changed by {change} after {max_iter} iterations; raise max_iter or tol")
    finally:
        links.unpersist()
    return ranks.select("id", "rank")


def song_graph_pagerank(events: DataFrame) -> DataFrame:
    """PageRank of (song, artist) pairs over the graph of in-session transitions.

    The pairs are numbered once, before the steps between them are counted, so
    these and the many rounds shuffle numbers instead of texts.
    """
    plays = filter_plays(events)
    songs = _checkpointed(plays.select(F.struct("song", "artist").alias("pair")).distinct()
                          .withColumn("id", F.monotonically_increasing_id()))
    edges = song_transitions(events, songs).select("src", "dst", F.col("transitions").cast("double").alias("w"))
    ranks = pagerank(songs.select("id"), _checkpointed(edges)).join(songs, "id")
    return ranks.select(F.col("pair.song").alias("song"), F.col("pair.artist").alias("artist"), "rank")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``id``) with the smallest id of its component.

    Each round a node takes the smallest label among itself and its neighbours
    and then that label's own label, which halves the way to the smallest id,
    so long chains need few rounds.  It ends when no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.where(F.col("src") != F.col("dst")).distinct().repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    labels = _checkpointed(nodes.select("id").distinct().select("id", F.col("id").alias("label")))
    try:
        while True:
            offers = (
                links.join(labels.select(F.col("id").alias("src"), "label"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer"))
            )
            new = labels.join(offers, "id", "left").select(
                "id", F.least("label", F.coalesce("offer", F.col("label"))).alias("label"),
                F.col("label").alias("old"),
            )
            new = _checkpointed(new)
            jumps = new.select(F.col("id").alias("label"), F.col("label").alias("further"))
            new = _checkpointed(new.join(jumps, "label", "left").select(
                "id", F.least("label", F.coalesce("further", F.col("label"))).alias("label"), "old"))
            changed = new.where(F.col("label") != F.col("old")).limit(1).count()
            labels = new.drop("old")
            if changed == 0:
                break
    finally:
        links.unpersist()
    return labels


def artist_co_listen_components(events: DataFrame) -> DataFrame:
    """Artists grouped into components linked by consecutive plays in a session."""
    nodes = filter_plays(events).where(F.col("artist").isNotNull()).select(F.col("artist").alias("id"))
    t = song_transitions(events).where(F.col("from_artist").isNotNull() & F.col("to_artist").isNotNull())
    edges = t.select(F.col("from_artist").alias("src"), F.col("to_artist").alias("dst")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("artist"), F.col("label").alias("component"), "size"
    )


# The same results stated in SQL (DuckDB dialect), for the tests, over a table named log_data.
SONG_TRANSITIONS_SQL = """
WITH items AS (SELECT sessionId, itemInSession, song, artist,
                      row_number() OVER (PARTITION BY sessionId, itemInSession
                                         ORDER BY song NULLS FIRST, artist NULLS FIRST) AS rn
               FROM log_data WHERE page = 'NextSong' AND sessionId IS NOT NULL AND itemInSession IS NOT NULL),
     steps AS (SELECT song AS from_song, artist AS from_artist,
                      lead(song) OVER w AS to_song, lead(artist) OVER w AS to_artist,
                      lead(itemInSession) OVER w AS nxt
               FROM items WHERE rn = 1
               WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession))
SELECT from_song, from_artist, to_song, to_artist, count(*) AS transitions
FROM steps WHERE nxt IS NOT NULL GROUP BY ALL
"""
