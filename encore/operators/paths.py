"""Page paths that many sessions follow."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.plays import PLAY_PAGE
from encore.session import checkpoint_root


def session_pages(events: DataFrame) -> DataFrame:
    """Per session with an event: its ``pages`` in order, without song plays and unnamed pages.

    Repeats of an event are one; if they disagree on the page, the smallest counts.
    """
    known = events.where("sessionId IS NOT NULL AND itemInSession IS NOT NULL")
    steps = known.groupBy("sessionId", "itemInSession").agg(F.min("page").alias("page"))
    seen = F.when(F.col("page") != PLAY_PAGE, F.struct("itemInSession", "page"))  # null for plays and null pages
    return steps.groupBy("sessionId").agg(F.sort_array(F.collect_list(seen)).alias("steps")).select(
        "sessionId", F.col("steps.page").alias("pages"))


def count_paths(visits: DataFrame, paths: list[tuple[int, ...]]) -> DataFrame:
    """How many sessions follow each of ``paths``, which are sorted: its ``number`` there and ``sessions``.

    ``visits`` holds lists of page numbers from 0 (``pages``) and how many
    ``sessions`` have each.  A task walks along all its lists at once and
    returns one count per path.  Paths that start alike share the walk.
    """

    def counts(batches):
        found = np.zeros(len(paths), "int64")
        for batch in batches:
            pages = batch.column("pages")
            # Each list is followed by a place for its end; place 0 is for lists that do not follow the path.
            ends = np.cumsum(pages.value_lengths().to_numpy() + 1)
            places = np.full(ends[-1] + 1, -1)
            inner = np.ones(len(places), bool)
            inner[0] = inner[ends] = False
            places[inner] = pages.flatten().to_numpy()
            starts = np.append(1, ends[:-1] + 1)
            end = np.append(0, np.repeat(ends, ends - starts + 1))
            sessions = np.append(0, np.repeat(batch.column("sessions").to_numpy(), ends - starts + 1))
            after = []  # per page: the place behind its next visit, from every place
            for page in range(places.max() + 1):
                visited = np.where(places == page, np.arange(len(places)), len(places))
                following = np.minimum.accumulate(visited[::-1])[::-1]
                after.append(np.where(following < end, following + 1, 0))
            walked, reached = (), [starts]
            for number, path in enumerate(paths):
                shared = next((k for k, (a, b) in enumerate(zip(walked, path)) if a != b), min(len(walked), len(path)))
                del reached[shared + 1:]
                for page in path[shared:]:
                    ahead = after[page][reached[-1]] if page < len(after) else reached[-1][:0]
                    reached.append(ahead[ahead > 0])
                found[number] += sessions[reached[-1]].sum()
                walked = path
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["number", "sessions"])

    return visits.mapInArrow(counts, "number long, sessions long").groupBy("number").agg(F.sum("sessions").alias("sessions"))


def frequent_page_paths(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Lists of two or more pages that at least two sessions and ``min_share`` of all sessions visit in this order.

    Other pages may lie between.  Paths grow by one page per level, and only
    paths whose first and last part are frequent are counted, as no other can be.
    The search ends at the first level without a frequent path.

    Each level reads the page lists again and shuffles counts only.  How many
    paths are frequent depends on ``min_share``, not on the number of sessions,
    so they are passed to the tasks as a list.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    sessions = session_pages(events).groupBy("pages").agg(F.count(F.lit(1)).alias("sessions")).checkpoint()
    total = sessions.agg(F.sum("sessions")).first()[0]
    enough = (F.col("sessions") >= 2) & (F.col("sessions") / F.lit(total) >= min_share)
    visitors = sessions.select("sessions", F.explode(F.array_distinct("pages")).alias("page")).groupBy("page").agg(
        F.sum("sessions").alias("sessions"))
    names = sorted(row.page for row in visitors.where(enough).collect())
    known = F.array(*map(F.lit, names)).cast("array<string>")
    numbers = F.transform("pages", lambda page: (F.array_position(known, page) - 1).cast("int"))
    visits = sessions.select(F.filter(numbers, lambda number: number >= 0).alias("pages"), "sessions").where(
        F.size("pages") > 1).groupBy("pages").agg(F.sum("sessions").alias("sessions")).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    frequent, found = [(number,) for number in range(len(names))], []
    while frequent:
        longer = defaultdict(list)
        for path in frequent:
            longer[path[:-1]].append(path[-1])
        possible = sorted((*path, page) for path in frequent for page in longer[path[1:]])
        counted = count_paths(visits, possible).where(enough).collect()
        frequent = [possible[row.number] for row in counted]
        found += [([names[page] for page in possible[row.number]], row.sessions) for row in counted]
    return spark.createDataFrame(found, "path array<string>, sessions bigint")
