"""Record linkage: customer entity resolution, fuzzy company matching and transfer graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.functions.text import normalize_name
from tailrace.operators.components import connected_components
from tailrace.operators.groups import with_group_aggregates
from tailrace.operators.page_rank import page_rank
from tailrace.operators.similar_names import similar_names
from tailrace.sources.tables import read_latest_extract, read_table


def build_transfer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posted transfers between different accounts as ``source, target, weight`` edges.

    A transfer identifies its recipient by account number, which resolves to the minimum account id
    that ever had that number. Transfers and holders are unioned and aggregated with salting to avoid
    a skewed join, since one number may receive transfers from a large share of all accounts.
    """
    transfers = (
        read_table(spark, data_dir, "bank_txns")
        .filter("txn_type = 'TRANSFER' AND status = 'POSTED'")
        .selectExpr("counterparty AS number", "account_id AS source", "NULL AS holder")
    )
    changes = read_table(spark, data_dir, "account_changes")
    holders = changes.selectExpr(
        "after.account_no", "NULL AS source", "account_id AS holder"
    )
    reference_counts = (
        transfers.union(holders).groupBy("number", "source", "holder").count()
    )
    resolved = with_group_aggregates(
        reference_counts, ["number"], ["source", "holder"], minima={"target": "holder"}
    )
    return resolved.filter("source != target").selectExpr(
        "source", "target", "count AS weight"
    )


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into the connected components of the transfer graph."""
    components = connected_components(build_transfer_edges(spark, data_dir))
    return components.toDF("account_id", "component_id", "component_size")


def transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts using 20 iterations of PageRank, weighted by the number of transfers."""
    ranks = page_rank(build_transfer_edges(spark, data_dir))
    return ranks.toDF("account_id", "score", "transfers_in", "transfers_out")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into identities by transitive matches on tax number, or on name and city.

    To avoid all-pairs edges, each customer links only to the minimum customer id per match key.
    """
    tin, name, city = (
        F.nullif(normalize_name(column), F.lit(""))
        for column in ("tin", "full_name", "city")
    )
    match_keys = F.array(
        F.when(tin.isNotNull(), F.array(tin)),
        F.when(name.isNotNull() & city.isNotNull(), F.array(name, city)),
    )
    customers = read_latest_extract(spark, data_dir).withColumnRenamed(
        "customer_id", "source"
    )
    customer_keys = customers.select("source", F.explode(match_keys).alias("trait"))
    matches = with_group_aggregates(
        customer_keys, ["trait"], ["source"], minima={"target": "source"}
    )
    edges = matches.filter("source != target").select("source", "target")
    self_loops = customers.select("source", "source")
    identities = connected_components(edges.union(self_loops))
    return identities.toDF("customer_id", "identity_id", "identity_size")


def company_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trade permit company names to all corporate customers within an edit distance of two."""
    permits = read_table(spark, data_dir, "trade_permits")
    companies = permits.select(normalize_name("company_name").alias("name")).filter(
        "name != ''"
    )
    corporate_customers = read_latest_extract(spark, data_dir).filter(
        "customer_type = 'CORPORATE'"
    )
    customers = corporate_customers.withColumn(
        "name", normalize_name("full_name")
    ).filter("name != ''")
    pairs = similar_names(companies, customers.select("name"))
    # Use a sort-merge join: names compress well, so a small file can be too large to broadcast.
    return pairs.join(customers.hint("merge"), F.expr("right_name = name")).selectExpr(
        "left_name AS company", "customer_id", "name AS customer_name", "distance"
    )
