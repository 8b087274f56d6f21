"""URL filter by explicit rules and by learned path templates.

Rules name a host and a path beginning; the most specific rule that fits a URL
decides. URLs without a rule are judged by templates learned from those with
one, whose verdicts serve as labels:

1. **Generalise.** A path's segments become literals or wildcards: numbers,
   digests and the like do at once, and so does any segment whose parent node
   has too many different children on that host, from the top level down.
2. **Merge.** On every host, branches of the tree that a two-proportion test
   can't tell from their siblings share one pool with them; so do branches with
   too few labels for the test, or none.
3. **Judge.** A template is blocked when its labelled URLs are purely blocked ones.
   Their share is smoothed towards the next wider group: the folders above it on
   its host, the host, the template on the host's parent domain, that domain, then
   the template on all hosts and everything labelled. A template without labels
   takes its siblings' share, but a pool that holds an allowed template blocks
   nothing, however large its blocked ones are.

Everything is built from Spark's own functions. URLs are reduced to one row for
each template and host before any join, so a huge host costs no more.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` URLs of ``host`` and its subdomains below ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
# Different children of a path node from which they count as variable.
MAX_CHILDREN = 20
# Folders on the way to a template that can have a share of their own; broken URLs have thousands.
MAX_FOLDERS = 32
# Labelled URLs that the wider group's share counts for.
SMOOTHING = 5.0
# Share of blocked URLs from which labels count as purely ``block``.
PURITY = 0.8
# Branches merge when their shares differ by less than this many standard errors.
ALIKE = 1.96
BROADCAST_TEMPLATES = 200_000


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """(name, verdict) of the most specific rule that fits, or NULL.

    That is the rule with the longest host and path together; of equally long
    ones the first.
    """
    found = F
    for rule in sorted(rules, key=lambda r: -len(r.name)):
        fits = (((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path))
        found = found.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
    return found.otherwise(F.lit(None)) if rules else F.lit(None).cast("struct<name:string,verdict:string>")


def _shape(segment: Column) -> Column:
    """A segment, or a wildcard for one that is a number, digest or id."""
    return (F.when(segment.rlike(r"^\d+(\.\w+)?$"), F.regexp_replace(segment, r"^\d+", "*"))
             .when(segment.rlike(r"^(?=.*\d)[0-9A-Fa-f-]{8,}$"), "*").otherwise(segment))


def template_tree(shapes: DataFrame, max_children: int = MAX_CHILDREN) -> DataFrame:
    """(host, shape, template) for distinct rows of (host, shape).

    A shape is an array of path segments. A segment becomes a wildcard where its
    parent has more than ``max_children`` different children on the host. That is
    decided level by level from the top, so all children of a wildcard count as
    children of one parent.
    """
    done, depth = [], 1  # every path begins with an empty segment
    left = shapes.select("host", "shape", F.slice("shape", 1, 1).alias("parent")).checkpoint()
    while True:
        # Only a parent of more than max_children shapes can have, or have below it, as many children.
        large = (left.where(F.size("shape") > depth)
                     .groupBy("host", "parent", F.get("shape", F.lit(depth)).alias("segment")).count()
                     .groupBy("host", "parent").agg(F.sum("count").alias("shapes"), F.count("*").alias("children"))
                     .where(F.col("shapes") > max_children)
                     .select("host", "parent", (F.col("children") > max_children).alias("wide")).checkpoint())
        rest = F.slice("shape", depth + 1, F.size("shape"))
        if not large.limit(1).count():
            done.append(left.select("host", "shape", F.array_join(F.concat("parent", rest), "/").alias("template")))
            return reduce(DataFrame.unionByName, done)
        level = left.join(large, ["host", "parent"], "left").checkpoint()
        goes_on = F.col("wide").isNotNull() & (F.size("shape") > depth)
        done.append(level.where(~goes_on).select(
            "host", "shape", F.array_join(F.concat("parent", rest), "/").alias("template")))
        segment = F.when(F.col("wide"), "*").otherwise(F.get("shape", F.lit(depth)))
        left = level.where(goes_on).select("host", "shape", F.concat("parent", F.array(segment)).alias("parent"))
        depth += 1


def _smoothed(blocked: Column, labelled: Column, wider: Column) -> Column:
    return (blocked + SMOOTHING * wider) / (labelled + SMOOTHING)


def _down_the_tree(nodes: Column, wider: Column) -> Column:
    """A branch's ``share`` of blocked URLs, from the counts of all nodes on its way down,
    and the ``lowest`` share among the templates that this rests on.

    The host's share is smoothed towards ``wider``. Below it, a node that a
    two-proportion test can't tell from its siblings shares their pool, which is
    its parent's share. So does one without labels. Any other node has its own
    share, smoothed towards its parent's.
    """
    start = F.struct(wider.alias("share"), F.lit(None).cast("bigint").alias("labelled"),
                     F.lit(None).cast("bigint").alias("blocked"), wider.alias("lowest"))

    def step(above, node):
        n, rest = node["labelled"], above["labelled"] - node["labelled"]
        pooled = above["blocked"] / F.greatest(above["labelled"], F.lit(1))
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest(n, F.lit(1)) + 1 / F.greatest(rest, F.lit(1))))
        apart = F.abs(node["blocked"] / F.greatest(n, F.lit(1))
                      - (above["blocked"] - node["blocked"]) / F.greatest(rest, F.lit(1)))
        alike = (n == 0) | (rest == 0) | (apart <= ALIKE * error)
        own = _smoothed(node["blocked"], n, above["share"])
        return F.struct(F.when(above["labelled"].isNotNull() & alike, above["share"]).otherwise(own).alias("share"),
                        n.alias("labelled"), node["blocked"].alias("blocked"),
                        F.coalesce(node["lowest"], above["lowest"]).alias("lowest"))

    return F.aggregate(nodes, start, step)


def judge_templates(counts: DataFrame) -> DataFrame:
    """(host, shape, template, p_block, pure) from (host, shape, labelled, blocked)."""
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    templates = (template_tree(counts).join(counts, ["host", "shape"])
                 .withColumn("domain", F.regexp_replace("host", r"^[^.]*\.(?=.*\.)", "")).checkpoint())
    total = templates.agg(*sums).head()
    overall = F.lit((total.blocked or 0) / total.labelled if total.labelled else 0.0)

    # From wide to narrow, each share smoothed towards the one before.
    everywhere = templates.groupBy("template").agg(*sums).select(
        "template", _smoothed(F.col("blocked"), F.col("labelled"), overall).alias("p_template"))
    domains = templates.groupBy("domain").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    whole_domain = _smoothed(F.col("all_blocked"), F.col("all_labelled"), F.col("p_template"))
    on_domain = (templates.groupBy("domain", "template").agg(*sums)
                 .join(everywhere, "template").join(domains, "domain")
                 .select("domain", "template",
                         _smoothed(F.col("blocked"), F.col("labelled"), whole_domain).alias("p_domain")))

    # A branch's nodes: the host ("/"), the folders down to it, and itself.
    segments = F.split("template", "/")
    folders = F.transform(F.sequence(F.lit(1), F.greatest(F.least(F.size(segments) - 1, F.lit(MAX_FOLDERS)), F.lit(1))),
                          lambda k: F.concat(F.array_join(F.slice(segments, F.lit(1), k), "/"), F.lit("/")))
    branches = (templates.groupBy("host", "domain", "template").agg(*sums)
                .select("*", F.posexplode(F.concat(folders, F.array("template"))).alias("depth", "node")))
    nodes = branches.groupBy("host", "node").agg(
        *sums, F.min(F.when(F.col("labelled") > 0, F.col("blocked") / F.col("labelled"))).alias("lowest"))
    ways = (branches.drop("labelled", "blocked").join(nodes, ["host", "node"])
            .groupBy("host", "domain", "template")
            .agg(F.array_sort(F.collect_list(F.struct("depth", "labelled", "blocked", "lowest"))).alias("nodes")))
    judged = (ways.join(on_domain, ["domain", "template"])
                  .select("host", "template", _down_the_tree(F.col("nodes"), F.col("p_domain")).alias("end"))
                  .select("host", "template", F.col("end.share").alias("p_block"),
                          ((F.col("end.share") >= PURITY) & (F.col("end.lowest") > 0.5)).alias("pure")))
    return templates.select("host", "shape", "template").join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, template, p_block) of every row of ``pages``.

    ``rule`` is NULL where no rule fits; then the template decides: ``block`` needs
    purely blocked labels, of which ``p_block`` is the smoothed share. NULL URLs and
    those without ``://`` have an empty host and path. Repeated rows stay.
    """
    checkpoint_dir(pages.sparkSession)
    url = F.col(url_col)
    urls = (pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
                 .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
                 .withColumn("shape", F.transform(F.split(F.rtrim(F.col("path"), F.lit("/")), "/"), _shape)))
    counts = urls.groupBy("host", "shape").agg(
        F.count("fit").alias("labelled"), F.count_if(F.col("fit.verdict") == "block").alias("blocked"))
    judged = judge_templates(counts.checkpoint()).checkpoint()
    if judged.limit(BROADCAST_TEMPLATES + 1).count() <= BROADCAST_TEMPLATES:
        judged = F.broadcast(judged)
    learned = F.when(F.col("pure"), "block").otherwise("allow")
    return urls.join(judged, ["host", "shape"]).select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", learned).alias("verdict"), "template", "p_block")


def pages_judged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, base_dir, "pages", ["page_id", "url"]))
