"""Repost clusters: connected components of postings sharing copied text.

Two postings are linked when their descriptions are equal, or when both
their company profile and title are equal (NULL and '' never link). Each
link key is reduced to a 256-bit digest of its exact text before anything is
shuffled, so the job moves fixed-size keys instead of long texts. Repeated
deliveries of a posting give the same keys and need no earlier removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.components import connected_components, star_links


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def link_keys(postings: DataFrame) -> DataFrame:
    """(job_id, key): one row per link key a posting carries."""
    desc_key = F.when(_present("description"),
                      F.unhex(F.sha2(F.concat(F.lit("d"), F.col("description")), 256)))
    # Length-prefixing the profile makes (profile, title) pairs unambiguous.
    pair = F.concat(F.lit("p"), F.length("company_profile").cast("string"), F.lit(":"),
                    F.col("company_profile"), F.col("title"))
    pair_key = F.when(_present("company_profile") & _present("title"),
                      F.unhex(F.sha2(pair, 256)))
    keys = postings.select("job_id", F.explode(F.array(desc_key, pair_key)).alias("key"))
    return keys.where(F.col("key").isNotNull()).distinct()


def repost_clusters(postings: DataFrame) -> DataFrame:
    """(job_id, cluster_id): cluster_id is the lowest job_id of the component."""
    clusters = connected_components(star_links(link_keys(postings), "key", "job_id"))
    return (postings.select("job_id").distinct()
            .join(clusters.withColumnRenamed("node", "job_id"), "job_id", "left")
            .select("job_id", F.coalesce("component", "job_id").alias("cluster_id")))
