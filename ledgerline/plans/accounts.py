"""Account structure: connected clusters of users and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start, utc_date
from ledgerline.functions.text import name_key_from_normalized, with_normalized_text
from ledgerline.operators.components import least_connected


def _node(kind: str, column: str) -> F.Column:
    # id first, so the least node of a set is the one with the least id.
    return F.struct(F.col(column).alias("id"), F.lit(kind).alias("type"))


def account_graph(users: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (type, id) and undirected edges between current users and
    companies: a user to its default company, a company to its owner.
    Referenced ids count as nodes even when no record exists."""
    u = users.where(F.col("user_id").isNotNull())
    c = companies.where(F.col("company_id").isNotNull())
    user_edges = u.where(F.col("default_company").isNotNull()).select(
        _node("user", "user_id").alias("a"), _node("company", "default_company").alias("b")
    )
    company_edges = c.where(F.col("owner").isNotNull()).select(
        _node("company", "company_id").alias("a"), _node("user", "owner").alias("b")
    )
    edges = user_edges.unionByName(company_edges)
    nodes = (
        u.select(_node("user", "user_id").alias("node"))
        .unionByName(c.select(_node("company", "company_id").alias("node")))
        .unionByName(edges.select(F.col("b").alias("node")))
        .distinct()
    )
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least ``id`` in its connected component; one without edges has its own."""
    centre = least_connected(edges).withColumnRenamed("node", "a")
    labelled = nodes.join(centre, nodes["node"] == centre["a"], "left")
    return labelled.select(
        F.col("node.id").alias("node_id"),
        F.col("node.type").alias("node_type"),
        F.coalesce(F.col("label"), F.col("node")).getField("id").alias("cluster_id"),
    )


def account_clusters(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Connected account clusters: one row per user or company node."""
    nodes, edges = account_graph(users, companies)
    return connected_components(nodes, edges)


def user_activation_funnel(
    users: DataFrame, companies: DataFrame, invoices: DataFrame, subscriptions: DataFrame, payments: DataFrame
) -> DataFrame:
    """How many users of each signup month own a company, issue invoices, subscribe and pay.

    A user's id begins with the second it was made in, in hexadecimal; other
    ids have an unknown month. Each user counts once in every column.
    """
    paid = payments.where(F.col("subscription_payments_id").isNotNull() & (F.col("status") == "success"))
    held = subscriptions.where(F.col("subscription_id").isNotNull())
    paying = held.join(paid.select("subscription_id"), "subscription_id", "left_semi")
    marks = (
        companies.where(F.col("company_id").isNotNull()).select("company_id", F.col("owner"), F.lit(0).alias("step"))
        .unionByName(invoices.where(F.col("invoice_id").isNotNull()).select("company_id", F.lit(None).cast("string").alias("owner"), F.lit(1).alias("step")))
        .unionByName(held.select("company_id", F.lit(None).cast("string").alias("owner"), F.lit(2).alias("step")))
        .unionByName(paying.select("company_id", F.lit(None).cast("string").alias("owner"), F.lit(3).alias("step")))
    )
    reached = [F.max(F.col("step") == i).alias(f"step{i}") for i in (1, 2, 3)]
    by_company = marks.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.max("owner").alias("owner"), *reached)
    by_owner = by_company.where(F.col("owner").isNotNull()).groupBy(F.col("owner").alias("_owner")).agg(*(F.max(f"step{i}").alias(f"step{i}") for i in (1, 2, 3)))
    seconds = F.when(F.col("user_id").rlike(r"^[0-9a-fA-F]{24}\z"), F.conv(F.substring("user_id", 1, 8), 16, 10).cast("bigint"))
    known = users.where(F.col("user_id").isNotNull()).join(by_owner, F.col("user_id") == F.col("_owner"), "left")
    return known.groupBy(month_start(utc_date(F.timestamp_seconds(seconds))).alias("signup_month")).agg(
        F.count("*").alias("users"),
        F.count("_owner").alias("with_company"),
        F.count_if("step1").alias("invoicing"),
        F.count_if("step2").alias("subscribed"),
        F.count_if("step3").alias("paying"),
    )


def _near_spellings(name: F.Column) -> F.Column:
    """Hashes of a name of six characters or more and of all ways to leave out one.

    Two names that differ by one character added, left out or replaced share a hash.
    """
    places = F.sequence(F.lit(0), F.length(name))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, F.length(name)))))
    return F.when(F.length(name) >= 6, F.array_distinct(shorter))


def company_duplicate_candidates(companies: DataFrame, users: DataFrame) -> DataFrame:
    """Groups of current companies that are probably one business entered
    more than once.

    Evidence keys per company: its normalised name with its owner, its
    normalised name with its country, its normalised email, and near
    spellings of its name with its owner's email. Companies
    sharing any key are linked, and linked companies form a candidate group
    (connected components over company-to-key edges, so no pairs are ever
    enumerated and a common key costs one edge per company). Returns each
    company in a group of two or more with the group id (least company id),
    the group size and the kinds of evidence it shares.
    """
    current = companies.where(F.col("company_id").isNotNull()).select(
        "company_id", "owner", "company_name", "country", "email"
    )
    owners = users.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_user"), F.col("email").alias("_user_email")
    )
    normalized = with_normalized_text(
        current.join(owners, F.col("owner") == F.col("_user"), "left"),
        {"_name": "company_name", "_country": "country", "_email": "email", "_owner_email": "_user_email"},
    )
    name, country, email = name_key_from_normalized("_name"), F.col("_country"), F.col("_email")
    keyed = normalized.select(
        "company_id",
        F.array(
            F.struct(
                F.lit("name_and_owner").alias("kind"),
                F.concat_ws("|", name, F.col("owner")).alias("value"),
                (name.isNotNull() & F.col("owner").isNotNull()).alias("ok"),
            ),
            F.struct(
                F.lit("name_and_country").alias("kind"),
                F.concat_ws("|", name, country).alias("value"),
                (name.isNotNull() & country.isNotNull()).alias("ok"),
            ),
            F.struct(F.lit("email").alias("kind"), email.alias("value"), email.isNotNull().alias("ok")),
        ).alias("_keys"),
    )
    evidence = keyed.select("company_id", F.explode("_keys").alias("_k")).where(F.col("_k.ok")).select(
        "company_id", F.col("_k.kind").alias("kind"), F.col("_k.value").alias("value")
    )
    near = normalized.where(F.col("_owner_email").isNotNull()).select(
        "company_id", "_owner_email", F.explode(_near_spellings(name)).alias("_spelling")
    )
    evidence = evidence.unionByName(
        near.select(
            "company_id",
            F.lit("similar_name_and_owner_email").alias("kind"),
            F.concat_ws("|", F.col("_spelling").cast("string"), "_owner_email").alias("value"),
        )
    )
    shared = evidence.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("_holders")).where(
        F.col("_holders") >= 2
    )
    links = evidence.join(shared, ["kind", "value"], "left_semi")
    edges = links.select(
        F.struct(F.col("company_id").alias("id"), F.lit("company").alias("type")).alias("a"),
        F.struct(F.concat_ws(":", "kind", "value").alias("id"), F.lit("key").alias("type")).alias("b"),
    )
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    labels = connected_components(nodes, edges).where(F.col("node_type") == "company")
    groups = labels.groupBy("cluster_id").agg(F.min("node_id").alias("duplicate_group"), F.count(F.lit(1)).alias("group_size"))
    kinds = links.groupBy("company_id").agg(F.sort_array(F.collect_set("kind")).alias("matched_on"))
    return (
        labels.join(groups, "cluster_id")
        .where(F.col("group_size") >= 2)
        .join(kinds, labels["node_id"] == kinds["company_id"])
        .select("company_id", "duplicate_group", F.col("group_size").cast("bigint"), "matched_on")
    )
