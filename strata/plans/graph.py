"""Graph analysis over vertex and edge tables, as joins and aggregations.

Traversals advance a frontier one hop per round with an anti-join against the
visited set, and connected components propagate minimum labels; both
checkpoint each round to the session's checkpoint folder so the plan (and the
lineage a lost executor would replay) stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.joins import hot_keys, skew_safe_join
from strata.session import checkpoint_root
from strata.sources.tables import Lake


def friendships(vertices: DataFrame, edges: DataFrame, persons_only: bool) -> DataFrame:
    """FRIEND edges as undirected pairs (a, b), both directions, no self-loops, repeats collapsed.

    Endpoints must be vertices (Persons when ``persons_only``).
    """
    v = vertices.filter(F.col("label") == "Person") if persons_only else vertices
    ids = v.select(F.col("vertex_id").alias("_id"))
    e = edges.filter((F.col("edge_type") == "FRIEND") & (F.col("src") != F.col("dst"))).select("src", "dst")
    e = e.join(ids.withColumnRenamed("_id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("_id", "dst"), "dst", "left_semi")
    both = e.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        e.select(F.col("dst").alias("a"), F.col("src").alias("b")))
    return both.distinct()


def k_hop(adjacency: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Vertices reachable from the seeds in 1..max_hops hops with their shortest distance.

    ``adjacency`` has columns (a, b); ``seeds`` has ``vertex_id``.
    """
    checkpoint_root(adjacency.sparkSession)
    visited = seeds.select("vertex_id", F.lit(0).alias("distance"))
    frontier = seeds.select("vertex_id")
    for hop in range(1, max_hops + 1):
        nxt = (frontier.join(adjacency, frontier.vertex_id == adjacency.a).select(F.col("b").alias("vertex_id"))
               .distinct().join(visited.select("vertex_id"), "vertex_id", "left_anti"))
        nxt = nxt.checkpoint()
        visited = visited.unionByName(nxt.withColumn("distance", F.lit(hop))).checkpoint()
        frontier = nxt
    return visited.filter(F.col("distance") > 0).select("vertex_id", F.col("distance").cast("int"))


def reach_from_smallest_person(vertices: DataFrame, edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """People reachable within ``max_hops`` friendship hops of the smallest Person id that has a friendship."""
    adj = friendships(vertices, edges, persons_only=False)
    persons = vertices.filter(F.col("label") == "Person").select(F.col("vertex_id").alias("a"))
    seed = adj.join(persons, "a", "left_semi").agg(F.min("a").alias("vertex_id"))
    return k_hop(adj, seed.filter(F.col("vertex_id").isNotNull()), max_hops)


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct neighbours per vertex id, either direction, self-loops ignored, dangling ids counted."""
    e = edges.filter(F.col("src") != F.col("dst"))
    pairs = e.select(F.col("src").alias("v"), F.col("dst").alias("n")).unionByName(
        e.select(F.col("dst").alias("v"), F.col("src").alias("n")))
    deg = pairs.distinct().groupBy("v").agg(F.count(F.lit(1)).alias("degree"))
    return deg.join(vertices.select(F.col("vertex_id").alias("v"), "label"), "v", "left").select(
        F.col("v").alias("vertex_id"), "label", "degree")


def supernodes(vertices: DataFrame, edges: DataFrame, threshold: int = 100) -> DataFrame:
    return degrees(vertices, edges).filter(F.col("degree") > threshold)


def ring_links(vertices: DataFrame, edges: DataFrame, max_sharers: int = 50) -> DataFrame:
    """Person-to-device/address links, leaving out things shared by more than ``max_sharers`` people."""
    persons = vertices.filter(F.col("label") == "Person").select(F.col("vertex_id").alias("src"))
    things = vertices.filter(F.col("label").isin("Device", "Address")).select(F.col("vertex_id").alias("dst"))
    links = (edges.filter(F.col("edge_type").isin("USES", "LIVES_AT")).select("src", "dst").distinct()
             .join(persons, "src", "left_semi").join(things, "dst", "left_semi"))
    sharers = links.groupBy("dst").agg(F.count(F.lit(1)).alias("_n"))
    return links.join(sharers.filter(F.col("_n") <= max_sharers).select("dst"), "dst", "left_semi")


def components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Connected components of people linked through shared things, by minimum-label propagation.

    Each thing becomes a star: every person who shares it is linked to the
    smallest person id sharing it (k links per thing, never all k^2 pairs).
    Each round then gives every person the smallest label among itself and its
    star neighbours, and lets it take its label's own label (pointer jumping),
    so long chains collapse in about log-many rounds.  Rounds stop when no
    label changes (one scalar per round reaches the driver); a graph that has
    not settled after ``max_rounds`` raises instead of returning partial
    clusters.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    hubs = links.groupBy("dst").agg(F.min("src").alias("_hub"))
    star = links.join(hubs, "dst").select(F.col("src").alias("a"), F.col("_hub").alias("b")).filter(
        F.col("a") != F.col("b"))
    edges = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = links.select(F.col("src").alias("p")).distinct().withColumn("label", F.col("p")).checkpoint()
    for _ in range(max_rounds):
        near = edges.join(labels, edges.b == labels.p).groupBy(F.col("a").alias("p")).agg(
            F.min("label").alias("_nl"))
        hop = labels.join(near, "p", "left").select(
            "p", F.least("label", F.coalesce("_nl", "label")).alias("_hop"), F.col("label").alias("_old"))
        target = hop.select(F.col("p").alias("_t"), F.col("_hop").alias("_tl2"))
        new = (hop.join(target, hop._hop == target._t, "left")
               .select("p", F.least("_hop", F.coalesce("_tl2", "_hop")).alias("label"), "_old")).checkpoint()
        changed = new.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def rings(vertices: DataFrame, edges: DataFrame, max_sharers: int = 50) -> DataFrame:
    comp = components(ring_links(vertices, edges, max_sharers))
    size = comp.groupBy("label").agg(F.count(F.lit(1)).alias("ring_size"))
    return (comp.join(size, "label").filter(F.col("ring_size") >= 2)
            .select(F.col("p").alias("vertex_id"), F.col("label").alias("ring_id"), "ring_size"))


def friend_suggestions(vertices: DataFrame, edges: DataFrame, min_mutual: int = 2, k: int = 5) -> DataFrame:
    """People sharing at least ``min_mutual`` friends with a person who are not yet friends, best ``k``.

    Two-hop paths through each friend are formed with hot friends spread over
    sub-keys and counted map-side before ranking.
    """
    f = friendships(vertices, edges, persons_only=True)
    left = f.select(F.col("b").alias("mid"), F.col("a").alias("person_id"))
    right = f.select(F.col("a").alias("mid"), F.col("b").alias("suggested_id"))
    ends = edges.filter(F.col("edge_type") == "FRIEND")
    hot = hot_keys(ends.select(F.col("src").alias("mid")).unionByName(ends.select(F.col("dst").alias("mid"))), ["mid"])
    paths = skew_safe_join(left, right, ["mid"], how="inner",
                           extra=F.col("_b.person_id") != F.col("_s.suggested_id"), spread_by=["person_id"], hot=hot)
    mutual = paths.groupBy("person_id", "suggested_id").agg(F.count(F.lit(1)).alias("mutual_friends"))
    mutual = mutual.filter(F.col("mutual_friends") >= min_mutual).join(
        f.select(F.col("a").alias("person_id"), F.col("b").alias("suggested_id")), ["person_id", "suggested_id"],
        "left_anti")
    w = Window.partitionBy("person_id").orderBy(F.col("mutual_friends").desc(), F.col("suggested_id").asc())
    return mutual.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def friend_of_friend_purchases(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Products bought by friends of friends (directed, as stored) that the person has not bought."""
    persons = vertices.filter(F.col("label") == "Person").select(F.col("vertex_id").alias("_id"))
    products = vertices.filter(F.col("label") == "Product").select(F.col("vertex_id").alias("_id"))
    friend = (edges.filter(F.col("edge_type") == "FRIEND").select("src", "dst").distinct()
              .join(persons.withColumnRenamed("_id", "src"), "src", "left_semi")
              .join(persons.withColumnRenamed("_id", "dst"), "dst", "left_semi"))
    bought = (edges.filter(F.col("edge_type") == "BOUGHT").select("src", "dst").distinct()
              .join(persons.withColumnRenamed("_id", "src"), "src", "left_semi")
              .join(products.withColumnRenamed("_id", "dst"), "dst", "left_semi"))
    pf = friend.select(F.col("src").alias("p"), F.col("dst").alias("f"))
    fq = friend.select(F.col("src").alias("f"), F.col("dst").alias("q"))
    two = pf.join(fq, "f").filter((F.col("p") != F.col("q")) & (F.col("p") != F.col("f")) & (F.col("f") != F.col("q")))
    qx = bought.select(F.col("src").alias("q"), F.col("dst").alias("x"))
    hot = hot_keys(edges.filter(F.col("edge_type") == "FRIEND").select(F.col("dst").alias("q")), ["q"])
    three = skew_safe_join(two, qx, ["q"], how="inner", spread_by=["p", "f"], hot=hot)
    own = bought.select(F.col("src").alias("p"), F.col("dst").alias("x"))
    kept = three.join(own, ["p", "x"], "left_anti")
    return kept.groupBy(F.col("p").alias("person_id"), F.col("x").alias("product_id")).agg(
        F.count_distinct("f", "q").alias("paths"))


def _g(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lake = Lake(spark, root)
    return lake.graph_vertices, lake.graph_edges


def run_graph_k_hop_reach(spark: SparkSession, root: str) -> DataFrame:
    return reach_from_smallest_person(*_g(spark, root))


def run_graph_supernodes(spark: SparkSession, root: str) -> DataFrame:
    return supernodes(*_g(spark, root))


def run_graph_rings(spark: SparkSession, root: str) -> DataFrame:
    return rings(*_g(spark, root))


def run_friend_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return friend_suggestions(*_g(spark, root)).select("person_id", "suggested_id", "mutual_friends", "rank")


def run_friend_of_friend_purchases(spark: SparkSession, root: str) -> DataFrame:
    return friend_of_friend_purchases(*_g(spark, root))


# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------

GRAPH_K_HOP_REACH_SQL = """
WITH e AS (SELECT DISTINCT src AS a, dst AS b FROM graph_edges
           WHERE edge_type = 'FRIEND' AND src <> dst AND src IN (SELECT vertex_id FROM graph_vertices)
             AND dst IN (SELECT vertex_id FROM graph_vertices)),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
seed AS (SELECT min(a) AS s FROM u WHERE a IN (SELECT vertex_id FROM graph_vertices WHERE label = 'Person')),
h1 AS (SELECT DISTINCT b AS v FROM u WHERE a = (SELECT s FROM seed)),
h2 AS (SELECT DISTINCT u.b AS v FROM h1 JOIN u ON u.a = h1.v),
h3 AS (SELECT DISTINCT u.b AS v FROM h2 JOIN u ON u.a = h2.v),
d AS (SELECT v, 1 AS d FROM h1 UNION ALL SELECT v, 2 FROM h2 UNION ALL SELECT v, 3 FROM h3)
SELECT v AS vertex_id, min(d)::INT AS distance FROM d WHERE v <> (SELECT s FROM seed) GROUP BY v
"""

GRAPH_SUPERNODES_SQL = """
WITH p AS (SELECT src AS v, dst AS n FROM graph_edges WHERE src <> dst
           UNION SELECT dst, src FROM graph_edges WHERE src <> dst),
d AS (SELECT v, count(*) AS degree FROM p GROUP BY 1)
SELECT d.v AS vertex_id, g.label, d.degree FROM d LEFT JOIN graph_vertices g ON g.vertex_id = d.v
WHERE d.degree > 100
"""

GRAPH_RINGS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT e.src, e.dst FROM graph_edges e
  WHERE e.edge_type IN ('USES', 'LIVES_AT')
    AND e.src IN (SELECT vertex_id FROM graph_vertices WHERE label = 'Person')
    AND e.dst IN (SELECT vertex_id FROM graph_vertices WHERE label IN ('Device', 'Address'))),
kept AS (SELECT * FROM links WHERE dst IN (SELECT dst FROM links GROUP BY dst HAVING count(*) <= 50)),
pp AS (SELECT DISTINCT a.src AS p, b.src AS q FROM kept a JOIN kept b ON a.dst = b.dst),
cc(p, lbl) AS (SELECT p, p FROM (SELECT DISTINCT p FROM pp)
               UNION SELECT pp.q, cc.lbl FROM cc JOIN pp ON cc.p = pp.p),
r AS (SELECT p, min(lbl) AS ring_id FROM cc GROUP BY p),
s AS (SELECT ring_id, count(*) AS ring_size FROM r GROUP BY 1)
SELECT r.p AS vertex_id, r.ring_id, s.ring_size FROM r JOIN s USING (ring_id) WHERE s.ring_size >= 2
"""

FRIEND_SUGGESTIONS_SQL = """
WITH persons AS (SELECT vertex_id FROM graph_vertices WHERE label = 'Person'),
e AS (SELECT DISTINCT src AS a, dst AS b FROM graph_edges
      WHERE edge_type = 'FRIEND' AND src <> dst AND src IN (SELECT * FROM persons) AND dst IN (SELECT * FROM persons)),
f AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
m AS (SELECT x.a AS person_id, y.b AS suggested_id, count(*) AS mutual_friends
      FROM f x JOIN f y ON x.b = y.a WHERE x.a <> y.b GROUP BY 1, 2),
c AS (SELECT * FROM m WHERE mutual_friends >= 2
        AND NOT EXISTS (SELECT 1 FROM f WHERE f.a = m.person_id AND f.b = m.suggested_id))
SELECT * FROM (SELECT person_id, suggested_id, mutual_friends,
  row_number() OVER (PARTITION BY person_id ORDER BY mutual_friends DESC, suggested_id ASC)::INT AS rank FROM c)
WHERE rank <= 5
"""

FRIEND_OF_FRIEND_PURCHASES_SQL = """
WITH persons AS (SELECT vertex_id FROM graph_vertices WHERE label = 'Person'),
products AS (SELECT vertex_id FROM graph_vertices WHERE label = 'Product'),
fr AS (SELECT DISTINCT src, dst FROM graph_edges WHERE edge_type = 'FRIEND'
       AND src IN (SELECT * FROM persons) AND dst IN (SELECT * FROM persons)),
bo AS (SELECT DISTINCT src, dst FROM graph_edges WHERE edge_type = 'BOUGHT'
       AND src IN (SELECT * FROM persons) AND dst IN (SELECT * FROM products)),
paths AS (SELECT DISTINCT a.src AS p, a.dst AS f, b.dst AS q, c.dst AS x
          FROM fr a JOIN fr b ON a.dst = b.src JOIN bo c ON c.src = b.dst
          WHERE a.src <> b.dst AND a.src <> a.dst AND a.dst <> b.dst)
SELECT p AS person_id, x AS product_id, count(*) AS paths FROM paths
WHERE NOT EXISTS (SELECT 1 FROM bo WHERE bo.src = paths.p AND bo.dst = paths.x)
GROUP BY 1, 2
"""


def lineage_reach(edges: DataFrame, seeds: DataFrame, direction: str = "downstream", max_rounds: int = 100) -> DataFrame:
    """Everything downstream (or upstream) of the seed nodes over a (src, dst) edge table, with distance.

    Rounds continue until no new node appears; a graph that is still growing
    after ``max_rounds`` raises instead of returning a partial answer.
    """
    adj = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b")) if direction == "downstream"
           else edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))).distinct()
    checkpoint_root(edges.sparkSession)
    visited = seeds.select("vertex_id", F.lit(0).alias("distance")).checkpoint()
    frontier = seeds.select("vertex_id")
    for hop in range(1, max_rounds + 1):
        nxt = (frontier.join(adj, frontier.vertex_id == adj.a).select(F.col("b").alias("vertex_id")).distinct()
               .join(visited.select("vertex_id"), "vertex_id", "left_anti")).checkpoint()
        if nxt.limit(1).count() == 0:
            return visited.filter(F.col("distance") > 0)
        visited = visited.unionByName(nxt.withColumn("distance", F.lit(hop))).checkpoint()
        frontier = nxt
    raise RuntimeError(f"lineage still growing after {max_rounds} rounds")


def path_pattern(vertices: DataFrame, edges: DataFrame, steps: list[tuple[str, str]], distinct_nodes: bool = True
                 ) -> DataFrame:
    """Node tuples along a fixed path of typed edges, one join per step.

    ``steps`` lists (edge_type, label of the node the edge leads to); the start
    node is the source of the first edge.  Output columns n0..nk hold the node
    ids; repeated edges are collapsed, and with ``distinct_nodes`` no node
    appears twice on a path.
    """
    labels = vertices.select("vertex_id", "label")
    path = None
    for i, (etype, label) in enumerate(steps):
        e = edges.filter(F.col("edge_type") == etype).select(F.col("src").alias(f"n{i}"),
                                                             F.col("dst").alias(f"n{i + 1}")).distinct()
        target = labels.filter(F.col("label") == label).select(F.col("vertex_id").alias(f"n{i + 1}"))
        e = e.join(target, f"n{i + 1}", "left_semi")
        path = e if path is None else path.join(e, f"n{i}")
    cols = [f"n{i}" for i in range(len(steps) + 1)]
    out = path.select(*cols)
    if distinct_nodes:
        for a in range(len(cols)):
            for b in range(a + 1, len(cols)):
                out = out.filter(F.col(cols[a]) != F.col(cols[b]))
    return out
