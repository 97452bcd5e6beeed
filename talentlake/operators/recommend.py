"""Skill recommendations for career requests.

A request is a row (request_id, target_role, current_skills); a table of a
million requests uses the same plan as one.  The catalogs (family skills,
role priorities) are small fixed tables; skill demand is the gold
``skills_demand`` table and grows with the postings.

Every demanded skill is a candidate for every request.  Listing them all
(``candidate_skills``) takes requests x vocabulary rows; ``grid_pairs`` spreads
them over a grid of tasks.  Recommending does without that product: the best
skills stand at the top of a few ranked lists, and a bound on the skills further
down tells when a request has seen enough (``career_recommendations``).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.text import strip_ws
from talentlake.operators.ranking import top_k
from talentlake.session import checkpoint_dir

# Ordered role-family rules: the first family whose keywords occur in the
# lower-cased target role wins; otherwise "general".
FAMILY_RULES = (
    ("ios", ("ios", "mobile")),
    ("data_science", ("data", "scientist", "analyst")),
    ("web_dev", ("web", "frontend", "backend")),
    ("devops", ("devops", "sre", "infrastructure")),
)

# Catalog points per category of the request's family that lists the skill.
CATEGORY_POINTS = (
    (("core", "must_have", "programming"), 1000.0),
    (("ui", "data", "frontend", "backend", "networking", "testing"), 800.0),
    (("advanced", "tools", "frameworks"), 600.0),
)
OTHER_CATEGORY_POINTS = 400.0

# Priority points of the tiers of the request's role.
TIER_POINTS = (("must_learn", 2000.0), ("should_learn", 1000.0), ("nice_to_have", 500.0))

# Easy skills get a small bonus, hard ones a small penalty.
BEGINNER_SKILLS = ("css", "excel", "git", "html", "linux")
ADVANCED_SKILLS = ("arkit", "kubernetes", "machine learning", "pytorch", "tensorflow")

PROGRESSION_POINTS = 50.0

# Learning phases by tier.
PHASES = (("immediate_focus", "must_learn"), ("next_phase", "should_learn"), ("future_goals", "nice_to_have"))

# Pairs per task of the request x skill grid.
GRID_CELL_PAIRS = 2_000_000


def role_family(role: Column) -> Column:
    """Skill family of a target role by the ordered substring rules."""
    r = F.lower(role)
    out = None
    for family, words in FAMILY_RULES:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.coalesce(r.contains(w), F.lit(False))
        out = F.when(cond, F.lit(family)) if out is None else out.when(cond, F.lit(family))
    return out.otherwise(F.lit("general"))


def held_skills(skills: Column, strip: bool) -> Column:
    """Lower-cased held skills (stripped when ``strip``); NULL entries and a
    NULL list hold nothing."""
    arr = F.coalesce(skills, F.array().cast("array<string>"))
    arr = F.filter(arr, lambda s: s.isNotNull())
    return F.transform(arr, lambda s: strip_ws(F.lower(s)) if strip else F.lower(s))


def grid_pairs(left: DataFrame, right: DataFrame, left_rows: int, right_rows: int, cell_pairs: int = GRID_CELL_PAIRS) -> DataFrame:
    """Every (left row, right row) pair, produced by an equi-join on a grid
    cell: left rows are hashed into ``a`` groups and copied to ``b`` cells,
    right rows hashed into ``b`` groups and copied to ``a`` cells, so each of
    the a*b join keys holds about left/a x right/b pairs."""
    pairs = max(1, left_rows) * max(1, right_rows)
    cells = max(1, math.ceil(pairs / cell_pairs))
    a = max(1, min(max(1, left_rows), math.ceil(math.sqrt(cells * max(1, left_rows) / max(1, right_rows)))))
    b = max(1, math.ceil(cells / a))
    lcols, rcols = left.columns, right.columns
    lg = left.select(*lcols, F.pmod(F.xxhash64(*lcols), F.lit(a)).alias("_ga"), F.explode(F.sequence(F.lit(0), F.lit(b - 1))).alias("_gb"))
    rg = right.select(*rcols, F.pmod(F.xxhash64(*rcols), F.lit(b)).alias("_gb"), F.explode(F.sequence(F.lit(0), F.lit(a - 1))).alias("_ga"))
    return lg.join(rg, ["_ga", "_gb"]).drop("_ga", "_gb")


def career_requests(requests: DataFrame) -> DataFrame:
    """Career requests with their family and held skills in both forms."""
    return requests.where(F.col("kind") == F.lit("career")).select(
        "request_id",
        "target_role",
        role_family(F.col("target_role")).alias("family"),
        held_skills(F.col("current_skills"), strip=False).alias("held_raw"),
        held_skills(F.col("current_skills"), strip=True).alias("held"),
    )


def recommend_by_demand(requests: DataFrame, demand: DataFrame, k: int = 20) -> DataFrame:
    """Per career request, the k most demanded skills it does not hold
    (lower-cased, untrimmed comparison), with the size of the demand table.

    Demanded skills have ranks.  Each request passes over the ranks that it holds
    and asks for the k others, so it costs its own list and k rows, however many
    skills another request holds."""
    reqs = career_requests(requests).select("request_id", F.array_distinct("held_raw").alias("held"))
    longest = reqs.select(F.coalesce(F.max(F.size("held")), F.lit(0))).first()[0]
    ranked = top_k(demand.select("skill", "count"), k + longest, [F.desc("count"), F.asc("skill")], rank_col="r")
    size = demand.select(F.count(F.lit(1))).scalar()
    held = reqs.select("request_id", F.explode("held").alias("skill")).join(ranked.select("skill", "r"), "skill")
    passed = reqs.select("request_id").join(held.groupBy("request_id").agg(F.sort_array(F.collect_list("r")).alias("held_ranks")), "request_id", "left")
    wanted = passed.select("request_id", "held_ranks", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    own = F.coalesce("held_ranks", F.array().cast("array<int>"))
    place = F.aggregate(own, F.col("rank"), lambda r, h: F.when(h <= r, r + 1).otherwise(r))
    out = wanted.select("request_id", "rank", place.alias("r")).join(ranked, "r")
    return out.select("request_id", F.col("rank").cast("int").alias("rank"), "skill", "count", size.alias("demand_size"))


def _candidates(requests: DataFrame, family_skills: DataFrame, demand: DataFrame) -> DataFrame:
    """Candidate rows carrying what scoring needs: request_id, family, role,
    held, skill, in_family and the skill's demand count.

    Family skills come from a join with the fixed catalog.  Demanded skills
    come from the request x vocabulary grid, minus those already listed for
    the family (an anti-join with the catalog), so each (request, skill)
    appears once without a shuffle over the product."""
    reqs = career_requests(requests).select(
        "request_id", "family", F.lower(F.col("target_role")).alias("role"), "held"
    )
    fam = family_skills.select("family", "skill").distinct()
    vocab = demand.select("skill", F.col("count").alias("demand")).where(F.col("skill").isNotNull())
    from_family = reqs.join(F.broadcast(fam), "family").join(vocab, "skill", "left")
    sides = reqs.select(F.lit("r").alias("side")).unionByName(vocab.select(F.lit("v").alias("side")))
    sizes = dict(sides.groupBy("side").count().collect())
    n_reqs, n_vocab = sizes.get("r", 0), sizes.get("v", 0)
    from_demand = grid_pairs(reqs, vocab, n_reqs, n_vocab).join(F.broadcast(fam), ["family", "skill"], "left_anti")
    cols = ["request_id", "family", "role", "held", "skill", "demand"]
    both = from_family.select(*cols, F.lit(True).alias("in_family")).unionByName(
        from_demand.select(*cols, F.lit(False).alias("in_family"))
    )
    return both.where(~F.array_contains(F.col("held"), F.col("skill")))


def candidate_skills(requests: DataFrame, family_skills: DataFrame, demand: DataFrame) -> DataFrame:
    """Per career request: its family's catalog skills plus every demanded
    skill, minus held skills (lower-cased, stripped); ``in_family`` marks
    catalog skills."""
    return _candidates(requests, family_skills, demand).select("request_id", "skill", "in_family")


def candidate_counts(requests: DataFrame, family_skills: DataFrame, demand: DataFrame) -> DataFrame:
    """Number of candidate skills per career request, |(F | V) - H| for its
    family's skills F, the demanded skills V (one row per skill in ``demand``)
    and its held skills H, computed without the request x vocabulary product:
    |F| + |V| - |F & V| per family, minus the held skills found in F or V."""
    reqs = career_requests(requests).select("request_id", "family", "held")
    fam = family_skills.select("family", "skill").distinct()
    vocab = demand.select("skill").where(F.col("skill").isNotNull())
    n_vocab = vocab.select(F.count(F.lit(1))).scalar()
    in_vocab = vocab.withColumn("in_v", F.lit(True))
    per_family = (
        fam.join(in_vocab, "skill", "left")
        .groupBy("family")
        .agg((F.count(F.lit(1)) - F.count_if(F.coalesce("in_v", F.lit(False)))).alias("only_family"))
    )
    held = reqs.select("request_id", "family", F.explode(F.array_distinct("held")).alias("skill"))
    hits = (
        held.join(F.broadcast(fam.withColumn("in_f", F.lit(True))), ["family", "skill"], "left")
        .join(in_vocab, "skill", "left")
        .where(F.coalesce("in_f", F.lit(False)) | F.coalesce("in_v", F.lit(False)))
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("held_hits"))
    )
    out = reqs.join(F.broadcast(per_family), "family", "left").join(hits, "request_id", "left")
    total = F.coalesce("only_family", F.lit(0)) + n_vocab - F.coalesce("held_hits", F.lit(0))
    return out.select("request_id", total.cast("long").alias("candidates"))


def _category_points(category: Column) -> Column:
    out = None
    for names, pts in CATEGORY_POINTS:
        cond = category.isin(list(names))
        out = F.when(cond, F.lit(pts)) if out is None else out.when(cond, F.lit(pts))
    return out.otherwise(F.lit(OTHER_CATEGORY_POINTS))


def _tier_points(tier: Column) -> Column:
    out = None
    for name, pts in TIER_POINTS:
        out = F.when(tier == F.lit(name), F.lit(pts)) if out is None else out.when(tier == F.lit(name), F.lit(pts))
    return out


def _difficulty_points(skill: Column) -> Column:
    easy, hard = skill.isin(list(BEGINNER_SKILLS)), skill.isin(list(ADVANCED_SKILLS))
    return F.when(easy, F.lit(10.0)).when(hard, F.lit(-5.0)).otherwise(F.lit(0.0))


def score_candidates(candidates: DataFrame, family_skills: DataFrame, role_priorities: DataFrame) -> DataFrame:
    """Score of every candidate row of ``_candidates``: catalog + demand +
    progression + priority + difficulty points (see the module constants).
    The catalogs are fixed, small tables and are broadcast."""
    cat = family_skills.groupBy("family", "skill").agg(F.sum(_category_points(F.col("category"))).alias("catalog"))
    pri = role_priorities.select("role", "skill", _tier_points(F.col("tier")).alias("pts")).groupBy("role", "skill").agg(
        F.max("pts").alias("priority")
    )
    c = candidates.join(F.broadcast(cat), ["family", "skill"], "left").join(F.broadcast(pri), ["role", "skill"], "left")
    progression = F.size(
        F.filter(F.col("held"), lambda h: F.col("skill").contains(h) | h.contains(F.col("skill")))
    ).cast("double") * F.lit(PROGRESSION_POINTS)
    difficulty = _difficulty_points(F.col("skill"))
    demand_pts = F.when(F.col("in_family"), F.lit(0.0)).otherwise(F.coalesce(F.col("demand") / F.lit(100.0), F.lit(0.0)))
    score = F.coalesce(F.col("catalog"), F.lit(0.0)) + demand_pts + progression + F.coalesce(F.col("priority"), F.lit(0.0)) + difficulty
    return c.select("request_id", "skill", "in_family", score.alias("score"))


def _short_parts(text: Column) -> Column:
    """Every stretch of up to three characters, the empty one included."""
    cut = lambda size: F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(size)))
    parts = F.when(F.length(text) > 0, F.concat(cut(1), cut(2), cut(3))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(F.lit("")), parts))


def related_skills(words: DataFrame, vocab: DataFrame) -> DataFrame:
    """Pairs of a held ``word`` and a demanded skill that contains it or is
    contained in it.  Both directions join on the first three characters of the
    shorter text, so the work follows the lengths of the texts."""
    start = lambda text: F.substring(text, 1, 3).alias("part")
    inner = words.select("word", start("word")).join(vocab.select("*", F.explode(_short_parts(F.col("skill"))).alias("part")), "part")
    outer = words.select("word", F.explode(_short_parts(F.col("word"))).alias("part")).join(vocab.select("*", start("skill")), "part")
    inner = inner.where(F.contains("skill", "word"))
    return inner.unionByName(outer.where(F.contains("word", "skill") & (F.col("word") != F.col("skill")))).drop("part")


def _by_demand(reqs: DataFrame, base: DataFrame, depth: int) -> DataFrame:
    """Add to each request the ``depth`` most demanded skills (``seen``) and the
    most that any other can score (``bound``): its demand is below theirs, and at
    best it is related to every held entry."""
    order = [F.desc("base"), F.asc("skill")]
    head = top_k(base, depth + 1, order).select(F.array_sort(F.collect_list(F.struct("rank", "skill", "demand", "base")))).scalar()
    seen = F.transform(F.slice("head", 1, depth), lambda s: F.struct(s["skill"].alias("skill"), s["demand"].alias("demand")))
    bound = F.get("head", F.lit(depth))["base"] + F.size("held") * PROGRESSION_POINTS
    return reqs.withColumn("head", head).withColumns({"seen": seen, "bound": bound}).drop("head")


def _by_entry(reqs: DataFrame, base: DataFrame, depth: int) -> DataFrame:
    """As ``_by_demand``, with the ``depth`` most demanded skills related to each
    held entry as well.  A skill below those places in all its lists has at most
    the demand found there: lists are passed from the most to the least demanded
    cut, and each adds its entry's points."""
    order = [F.desc("base"), F.asc("skill")]
    words = reqs.select("request_id", F.explode("held").alias("word")).groupBy("request_id", "word").agg(F.count("*").alias("times"))
    lists = top_k(related_skills(words.where("word != ''").select("word").distinct(), base), depth + 1, order, ["word"])
    found = words.join(lists, "word").groupBy("request_id").agg(
        F.collect_set(F.when(F.col("rank") <= depth, F.struct("skill", "demand"))).alias("related"),
        F.collect_list(F.when(F.col("rank") > depth, F.struct("base", "times"))).alias("cuts"),
    )

    def add(known: Column, cut: Column) -> Column:
        points = known["points"] + cut["times"] * PROGRESSION_POINTS
        return F.struct(points.alias("points"), F.greatest(known["bound"], cut["base"] + points).alias("bound"))

    both = _by_demand(reqs, base, depth).join(found, "request_id", "left")
    seen = F.array_union("seen", F.coalesce("related", F.slice("seen", 1, 0)))
    everywhere = F.size(F.filter("held", lambda h: h == F.lit(""))) * PROGRESSION_POINTS  # an empty entry is related to all
    start = F.struct(everywhere.alias("points"), (F.col("bound") - F.size("held") * PROGRESSION_POINTS + everywhere).alias("bound"))
    bound = F.aggregate(F.sort_array("cuts", asc=False), start, add)["bound"]
    return both.withColumns({"seen": seen, "bound": F.coalesce(bound, start["bound"])}).drop("related", "cuts")


def _candidates_seen(reqs: DataFrame, family_skills: DataFrame, role_priorities: DataFrame, vocab: DataFrame) -> DataFrame:
    """The skills that a request has seen and those of its family and role."""
    fam = family_skills.select("family", "skill").distinct()
    listed = role_priorities.select("role", "skill").distinct().join(vocab, "skill").groupBy("role").agg(F.collect_list(F.struct("skill", "demand")).alias("listed"))
    own = reqs.join(F.broadcast(listed), "role", "left")
    cols = ["request_id", "family", "role", "held"]
    outside = own.select(*cols, F.explode(F.array_union("seen", F.coalesce("listed", F.slice("seen", 1, 0)))).alias("s")).select(*cols, "s.*")
    outside = outside.join(F.broadcast(fam), ["family", "skill"], "left_anti").withColumn("in_family", F.lit(False))
    inside = reqs.select(*cols).join(F.broadcast(fam), "family").withColumn("demand", F.lit(None).cast("long")).withColumn("in_family", F.lit(True))
    return outside.unionByName(inside).where(~F.array_contains("held", F.col("skill")))


def career_recommendations(
    requests: DataFrame, family_skills: DataFrame, role_priorities: DataFrame, demand: DataFrame, k: int = 20, depth: int = 200
) -> DataFrame:
    """The k best-scored candidates per request (score descending, skill
    ascending) with the request's number of candidates.

    The ``depth`` most demanded skills come first.  A request is settled once its
    k-th score is above what any skill further down can reach.  The others also
    look at the skills related to what they hold, and then eight times deeper
    each time, until all skills are seen."""
    vocab = demand.select("skill", F.col("count").alias("demand")).where(F.col("skill").isNotNull())
    base = vocab.withColumn("base", F.col("demand") / 100 + _difficulty_points(F.col("skill")))
    size = vocab.count()
    open_ = career_requests(requests).select("request_id", "family", F.lower("target_role").alias("role"), "held")
    look, settled = _by_demand, []
    while True:
        looked = look(open_, base, depth)
        scored = score_candidates(_candidates_seen(looked, family_skills, role_priorities, vocab), family_skills, role_priorities)
        best = top_k(scored, k, [F.desc("score"), F.asc("skill")], partition_by=["request_id"]).select("request_id", "rank", "skill", "score")
        if size <= depth:
            settled.append(best)
            break
        own = Window.partitionBy("request_id")
        sure = (F.count("skill").over(own) == k) & (F.min("score").over(own) > F.col("bound") + 1e-6)
        # A request without a candidate so far stays, with a row of nulls.
        best = looked.select("request_id", "bound").join(best, "request_id", "left").withColumn("sure", sure)
        checkpoint_dir(requests.sparkSession)
        best = best.checkpoint()  # both the answer and the next round read it
        settled.append(best.where("sure").select("request_id", "rank", "skill", "score"))
        rest = best.where("not sure").select("request_id").distinct()
        if rest.isEmpty():
            break
        open_ = open_.join(rest, "request_id", "left_semi")
        look, depth = _by_entry, depth * (8 if look is _by_entry else 1)
    counts = candidate_counts(requests, family_skills, demand)
    ranked = reduce(DataFrame.union, settled)
    return ranked.join(counts, "request_id").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "skill", "score", "candidates"
    )


def learning_path(
    requests: DataFrame, recommendations: DataFrame, family_skills: DataFrame, role_priorities: DataFrame,
    top: int = 15, per_phase: int = 5,
) -> DataFrame:
    """Split each request's first ``top`` recommendations into learning phases
    by the tiers of its matched role, ``per_phase`` skills each.

    The matched role is the first priority role (by role_order) that contains
    the lower-cased target or is contained in it; the role list is a small
    fixed catalog, read as a scalar subquery."""
    roles = role_priorities.select("role", "role_order").distinct()
    role_list = roles.select(F.array_sort(F.collect_list(F.struct("role_order", "role")))).scalar()
    reqs = requests.where(F.col("kind") == F.lit("career")).select(
        "request_id",
        role_family(F.col("target_role")).alias("family"),
        F.lower(F.col("target_role")).alias("t"),
        role_list.alias("roles"),
    )
    matches = F.filter("roles", lambda r: r["role"].contains(F.col("t")) | F.col("t").contains(r["role"]))
    matched = F.when(F.coalesce(F.col("t"), F.lit("")) != F.lit(""), F.get(matches, 0)["role"])
    reqs = reqs.select("request_id", "family", matched.alias("matched_role"))
    fam = family_skills.select("family", "skill", F.lit(True).alias("in_fam")).distinct()
    tier_rank = F.when(F.col("tier") == F.lit("must_learn"), F.lit(1)).when(F.col("tier") == F.lit("should_learn"), F.lit(2)).otherwise(F.lit(3))
    tiers = role_priorities.groupBy(F.col("role").alias("matched_role"), "skill").agg(
        F.min_by("tier", tier_rank).alias("tier")
    )
    recs = recommendations.where(F.col("rank") <= F.lit(top)).join(reqs, "request_id")
    recs = recs.join(tiers, ["matched_role", "skill"], "left").join(fam, ["family", "skill"], "left")
    tier = (
        F.when(F.col("matched_role").isNull(), F.lit("should_learn"))
        .when(F.col("tier").isNotNull(), F.col("tier"))
        .when(F.coalesce(F.col("in_fam"), F.lit(False)), F.lit("should_learn"))
        .otherwise(F.lit("nice_to_have"))
    )
    phase = None
    for name, t in PHASES:
        phase = F.when(tier == F.lit(t), F.lit(name)) if phase is None else phase.when(tier == F.lit(t), F.lit(name))
    staged = recs.select("request_id", "rank", "skill", phase.alias("phase"))
    ranked = top_k(staged, per_phase, [F.asc("rank")], partition_by=["request_id", "phase"], rank_col="position")
    return ranked.select("request_id", "phase", F.col("position").cast("int").alias("position"), "skill")
