"""The pages of a site: how many clicks they lie from the home page, and patterns of their addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.operators.access_log import referer_host
from loglex.session import stored

#: The text of a URL after its host and port, up to the query or fragment.
URL_PAGE = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"


def clicks_from_home(lines: DataFrame, host: str = "www.example.org", home: str = "/index.php") -> DataFrame:
    """(page, clicks): the least number of links from ``home`` to each page; NULL if none lead there.

    A line whose referer is a page of ``host`` is a link from that page to the requested one.
    Query strings are left out. Each step follows the links of the pages found in the step
    before, in one join, until no new page turns up.
    """
    p = A.pieces(F.col("line"))
    referer = A.piece(p, 3, 4)
    linking = F.when(referer_host(referer) == host, F.regexp_extract(referer, URL_PAGE, 1))
    own = F.substring_index(F.get(A.request_tokens(p), 1), "?", 1)
    seen = lines.select(F.when(linking == "", "/").otherwise(linking).alias("linking"), own.alias("page")).distinct()
    links = stored(seen, "page-links")
    pages = links.select("page").union(links.select("linking")).where("page IS NOT NULL").distinct()
    reached = stored(pages.where(F.col("page") == home).withColumn("clicks", F.lit(0)), "pages-reached")
    latest, clicks = reached, 0
    while not latest.isEmpty():
        clicks += 1
        ahead = links.join(latest.select(F.col("page").alias("linking")), "linking").select("page").where("page IS NOT NULL").distinct()
        latest = stored(ahead.join(reached, "page", "left_anti").withColumn("clicks", F.lit(clicks)), "pages-reached")
        reached = reached.union(latest)
    return pages.join(reached, "page", "left")


def url_templates(lines: DataFrame, most: int = 50) -> DataFrame:
    """(template, paths, hits): requested paths, with ``*`` for a segment that has more than
    ``most`` distinct values among the paths that are equal before it.

    Counts lines answered with 2xx or 3xx. Segments are folded from left to right. Paths that
    are equal so far and no more than ``most`` in number can't branch any further, so each
    step goes on with the crowded ones alone.
    """
    p = A.pieces(F.col("line"))
    log = lines.select(F.get(A.request_tokens(p), 1).alias("path"), A.status_of(A.tail_tokens(A.tail(p))).alias("status"))
    asked = log.where(F.col("path").startswith("/") & F.col("status").rlike(r"^[23][0-9]{2}\z"))
    paths = asked.groupBy(F.substring_index("path", "?", 1).alias("path")).agg(F.count(F.lit(1)).alias("hits"))
    segments = F.split(F.expr("substring(path, 2)"), "/", -1)
    open_ = stored(paths.select(F.lit("").alias("folded"), segments.alias("rest"), "hits"), "open-paths")
    done = []
    while not open_.isEmpty():
        crowded = open_.groupBy("folded").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("folded", F.lit(True).alias("_crowded"))
        # The folded part is a text of whole segments, so equal texts are equal segments.
        marked = open_.join(crowded, "folded", "left")
        settled = F.col("_crowded").isNull() | (F.size("rest") == 0)
        whole = F.when(F.size("rest") == 0, F.col("folded")).otherwise(F.concat_ws("/", "folded", F.array_join("rest", "/")))
        done.append(stored(marked.where(settled).select(whole.alias("template"), "hits"), "folded-paths"))
        going = marked.where(~settled).withColumn("next", F.get("rest", F.lit(0)))
        wide = going.select("folded", "next").distinct().groupBy("folded").agg((F.count(F.lit(1)) > most).alias("_wide"))
        segment = F.when(F.col("_wide"), "*").otherwise(F.col("next"))
        rest = F.expr("slice(rest, 2, size(rest))")
        open_ = stored(going.join(wide, "folded").select(F.concat("folded", F.lit("/"), segment).alias("folded"), rest.alias("rest"), "hits"), "open-paths")
    templates = done[0] if done else open_.select(F.col("folded").alias("template"), "hits")
    for more in done[1:]:
        templates = templates.union(more)
    return templates.groupBy("template").agg(F.count(F.lit(1)).alias("paths"), F.sum("hits").cast("bigint").alias("hits"))
