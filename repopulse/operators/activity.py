"""Activity analytics over deduplicated commits, pull requests and issues.

Inputs are the reduced entities of :mod:`repopulse.operators.dedup`
(``distinct_commits``, ``current_pull_requests``, ``current_issues``,
``current_repositories``) unless a docstring says otherwise.  Every operator
aggregates before it joins or windows, so a repository holding a large share
of the rows is reduced to at most one row per day (or month, or author) before
any per-repository step, and windows only ever run over such bounded series.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import as_date, commit_type, hours_between, month_start, normalise_label, week_start
from repopulse.operators.ranking import rank_desc, running_sum


def _cnt() -> Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- pull requests


def close_hours(prs: DataFrame) -> DataFrame:
    """Closed pull requests with ``close_hours`` from creation to merge (if merged) or close."""
    end = F.coalesce("merged_at", "closed_at")
    return prs.where(F.col("closed_at").isNotNull()).withColumn("close_hours", hours_between(F.col("created_at"), end))


def nearest_rank_percentiles(values: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest v with at least p% of values <= v.

    Works on the histogram of distinct values per group, so a group with many
    rows costs no more than its number of distinct values.
    """
    hist = values.groupBy(group, value).agg(_cnt().alias("_c"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    cum = hist.select(group, value, F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(whole).alias("_n"))
    aggs = [F.count_if(F.lit(True)).alias("_values")]
    for name, p in percents.items():
        reached = F.col("_cum") * 100 >= F.col("_n") * p
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(group).agg(F.max("_n").alias("_n"), *aggs[1:])


def pr_close_time_percentiles(prs: DataFrame) -> DataFrame:
    """Per repository: closed pull requests and the median and 90th percentile of close hours."""
    closed = close_hours(prs)
    pct = nearest_rank_percentiles(closed, "repo_full_name", "close_hours", {"p50_hours": 50, "p90_hours": 90})
    return pct.select("repo_full_name", F.col("_n").cast("long").alias("closed_prs"), F.col("p50_hours").cast("long"), F.col("p90_hours").cast("long"))


def pr_review_latency(prs: DataFrame, events: DataFrame) -> DataFrame:
    """Per repository: hours until a first review, and pull requests merged unreviewed or by their author.

    A review is any event but a merge by someone other than the author; an
    unknown account counts as someone else.  Events are reduced to one row per
    pull request and account before they meet the pull requests.
    """
    merge = F.col("event") == "merged"
    by_actor = events.groupBy("repo_full_name", "pr_number", "actor_login").agg(
        F.count_if(F.col("event").isin("approved", "changes_requested", "commented")).alias("_reviews"),
        F.min(F.when(F.col("event").isin("approved", "changes_requested", "commented"), F.col("created_at"))).alias("_reviewed_at"),
        F.count_if(merge).alias("_merges"),
    )
    own = F.coalesce(F.col("actor_login") == F.col("user_login"), F.lit(False))
    opened = prs.select("repo_full_name", "pr_number", "user_login", "created_at", "merged_at")
    per_pr = opened.join(by_actor, ["repo_full_name", "pr_number"], "left").groupBy("repo_full_name", "pr_number").agg(
        F.first("created_at").alias("created_at"),
        F.first("merged_at").alias("merged_at"),
        F.coalesce(F.max(~own & (F.col("_reviews") > 0)), F.lit(False)).alias("reviewed"),
        F.min(F.when(~own, F.col("_reviewed_at"))).alias("first_review"),
        F.coalesce(F.max(own & (F.col("_merges") > 0)), F.lit(False)).alias("self_merged"),
    )
    merged = F.col("merged_at").isNotNull()
    reviewed_before = F.coalesce(F.col("first_review") <= F.col("merged_at"), F.lit(False))
    totals = per_pr.groupBy("repo_full_name").agg(
        _cnt().alias("pull_requests"),
        F.count_if("reviewed").alias("reviewed"),
        F.count_if(merged).alias("merged"),
        F.count_if(merged & ~reviewed_before).alias("merged_unreviewed"),
        F.count_if(merged & F.col("self_merged")).alias("self_merged"),
    )
    waits = per_pr.select("repo_full_name", hours_between(F.col("created_at"), F.col("first_review")).alias("wait")).where("wait IS NOT NULL")
    percentiles = nearest_rank_percentiles(waits, "repo_full_name", "wait", {"p50_wait_hours": 50, "p90_wait_hours": 90}).withColumnRenamed("repo_full_name", "_repo")
    return totals.join(percentiles, F.col("repo_full_name").eqNullSafe(F.col("_repo")), "left").select(
        "repo_full_name", "pull_requests", "reviewed", "p50_wait_hours", "p90_wait_hours", "merged", "merged_unreviewed", "self_merged"
    )


def pr_merge_rate_by_author(prs: DataFrame) -> DataFrame:
    """Per author: pull requests opened, merged, closed unmerged, still open, and the merge rate."""
    merged = F.col("merged_at").isNotNull()
    closed = F.col("closed_at").isNotNull()
    out = prs.where(F.col("user_login").isNotNull()).groupBy("user_login").agg(
        _cnt().alias("opened"),
        F.count_if(merged).alias("merged"),
        F.count_if(closed & ~merged).alias("closed_unmerged"),
        F.count_if(~closed).alias("still_open"),
    )
    decided = F.col("merged") + F.col("closed_unmerged")
    return out.withColumn("merge_rate", F.when(decided > 0, F.col("merged") / decided))


def pr_state_transitions(raw_prs: DataFrame) -> DataFrame:
    """Per repository: pull requests first exported open, and how many of those later closed or merged.

    An append-only load keeps only the first row of each pull request and so
    never sees these transitions.
    """
    keyed = raw_prs.where(F.col("pr_number").isNotNull())
    per_key = keyed.groupBy("repo_full_name", "pr_number").agg(
        F.min_by(F.col("closed_at").isNull(), F.struct("export_file", "updated_at")).alias("first_open"),
        F.max(F.col("closed_at").isNotNull()).alias("ever_closed"),
        F.max(F.col("merged_at").isNotNull()).alias("ever_merged"),
    )
    first_open = F.col("first_open")
    return per_key.groupBy("repo_full_name").agg(
        _cnt().alias("keys"),
        F.count_if(first_open).alias("first_seen_open"),
        F.count_if(first_open & F.col("ever_closed")).alias("closed_later"),
        F.count_if(first_open & F.col("ever_closed") & F.col("ever_merged")).alias("merged_later"),
    )


def pr_commit_window(prs: DataFrame, commits: DataFrame) -> DataFrame:
    """For each closed pull request, its author's commits in the same repository while it was open.

    Pull-request bounds and commits are merged into one ordered event stream
    per (repository, author); a segmented running count of commits gives the
    count before the opening and up to the closing, and their difference is
    the answer.  No pull request is ever paired with individual commits.
    """
    eligible = prs.where(F.col("user_login").isNotNull() & (F.col("closed_at") > F.col("created_at")))
    bounds = eligible.select(
        "repo_full_name", F.col("user_login").alias("login"), "pr_number",
        F.array(
            F.struct(F.col("created_at").alias("t"), F.lit(0).alias("kind")),
            F.struct(F.col("closed_at").alias("t"), F.lit(2).alias("kind")),
        ).alias("_b"),
    ).select("repo_full_name", "login", "pr_number", F.explode("_b").alias("_b")).select(
        "repo_full_name", "login", "pr_number", "_b.t", "_b.kind", F.lit(0).alias("w")
    )
    # Only commits of authors that have an eligible pull request in that repository matter.
    authors = eligible.select("repo_full_name", F.col("user_login").alias("login")).distinct()
    events = commits.where(F.col("author_login").isNotNull()).select(
        "repo_full_name", F.col("author_login").alias("login"), F.lit(None).cast("long").alias("pr_number"),
        F.col("author_date").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("w"),
    ).join(authors, ["repo_full_name", "login"], "left_semi").unionByName(bounds)
    # Opening bounds sort before commits at the same instant, closing bounds after.
    order = [F.col("t"), F.col("kind"), F.col("pr_number")]
    counted = running_sum(events, order, ["repo_full_name", "login"], "w", "_seen")
    marks = counted.where(F.col("kind") != 1)
    return marks.groupBy("repo_full_name", "pr_number").agg(
        (F.max(F.when(F.col("kind") == 2, F.col("_seen"))) - F.max(F.when(F.col("kind") == 0, F.col("_seen")))).cast("long").alias("commits_in_window")
    )


# ---------------------------------------------------------------- issues


def issue_backlog_daily(issues: DataFrame, start: date, end: date) -> DataFrame:
    """Open issues per repository at the end of each day from ``start`` to ``end``.

    An issue is open at the end of day D when it was created before D + 1 and
    is not closed before D + 1.  Each issue contributes +1 on its creation date
    and -1 on its closing date; one closed on a date before its creation was
    never open and contributes nothing, though both dates count it.  The backlog is the running sum of those daily
    deltas over a dense calendar per repository, started from the balance of
    all earlier days.
    """
    created = F.to_date("created_at")
    closed = F.to_date("closed_at")
    was_open = F.when(closed < created, 0).otherwise(1)
    opens = issues.select("repo_full_name", created.alias("day"), was_open.alias("delta"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closes = issues.where(F.col("closed_at").isNotNull()).select(
        "repo_full_name", closed.alias("day"), (-was_open).alias("delta"), F.lit(0).alias("opened"), F.lit(1).alias("closed")
    )
    daily = opens.unionByName(closes).groupBy("repo_full_name", "day").agg(
        F.sum("delta").alias("delta"), F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    first = as_date(start)
    opening = daily.where(F.col("day") < first).groupBy("repo_full_name").agg(F.sum("delta").alias("_base"))
    calendar = issues.select("repo_full_name").distinct().select(
        "repo_full_name", F.explode(F.sequence(first, as_date(end))).alias("backlog_date")
    )
    dense = (
        calendar.join(daily.withColumnRenamed("day", "backlog_date"), ["repo_full_name", "backlog_date"], "left")
        .join(opening, "repo_full_name", "left")
        .fillna(0, ["delta", "opened", "closed", "_base"])
    )
    upto = Window.partitionBy("repo_full_name").orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = dense.select(
        "repo_full_name",
        "backlog_date",
        (F.col("_base") + F.sum("delta").over(upto)).cast("long").alias("open_issues"),
        F.col("opened").cast("long").alias("opened_today"),
        F.col("closed").cast("long").alias("closed_today"),
    )
    return out.where((F.col("open_issues") > 0) | (F.col("opened_today") > 0) | (F.col("closed_today") > 0))


def issue_label_counts(issues: DataFrame) -> DataFrame:
    """Issues per normalised label and creation month, with how many are still open."""
    labels = F.array_distinct(F.filter(F.transform("labels", normalise_label), lambda x: x.isNotNull()))
    tagged = issues.select(F.explode(labels).alias("label"), month_start(F.col("created_at")).alias("month"), F.col("closed_at").isNull().alias("open"))
    return tagged.groupBy("label", "month").agg(_cnt().alias("issues"), F.count_if("open").alias("open_issues"))


# ---------------------------------------------------------------- commits


def daily_commit_counts(commits: DataFrame) -> DataFrame:
    """Commits per repository and calendar date of ``author_date``."""
    return commits.groupBy("repo_full_name", F.to_date("author_date").alias("activity_date")).agg(_cnt().alias("commits"))


def rolling_7d_commits(commits: DataFrame) -> DataFrame:
    """Per repository and active day: commits that day and over the seven days ending that day."""
    daily = daily_commit_counts(commits).withColumn("_day", F.unix_date("activity_date"))
    week = Window.partitionBy("repo_full_name").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "repo_full_name", "activity_date", F.col("commits").alias("commits_day"), F.sum("commits").over(week).alias("commits_7d")
    )


def commit_spike_detection(commits: DataFrame, start: date, end: date, baseline_days: int = 28, sigmas: float = 3.0, min_commits: int = 5) -> DataFrame:
    """Repository days whose commits exceed the trailing mean by ``sigmas`` population deviations.

    Days from ``start`` to ``end`` with a full ``baseline_days`` history are
    tested.  Days without commits count as zeros of the baseline but need no
    rows: mean and deviation follow from the sums of the counts and of their
    squares over the active days, in whole numbers up to the last step.
    """
    first, last = as_date(start), as_date(end)
    daily = daily_commit_counts(commits).where(F.col("activity_date").between(first, last))
    trail = Window.partitionBy("repo_full_name").orderBy(F.unix_date("activity_date")).rangeBetween(-baseline_days, -1)
    total = F.coalesce(F.sum("commits").over(trail), F.lit(0))
    squares = F.coalesce(F.sum(F.col("commits") * F.col("commits")).over(trail), F.lit(0))
    scored = daily.select(
        "repo_full_name", "activity_date", F.col("commits").cast("long").alias("commits"),
        (total / baseline_days).alias("baseline_mean"),
        (F.sqrt(baseline_days * squares - total * total) / baseline_days).alias("baseline_sd"),
    )
    tested_from = F.date_add(first, baseline_days)
    return scored.where(
        (F.col("activity_date") >= tested_from)
        & (F.col("commits") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
        & (F.col("commits") >= min_commits)
    )


def author_commit_counts(commits: DataFrame) -> DataFrame:
    """Commits per repository and (non-NULL) author."""
    return commits.where(F.col("author_login").isNotNull()).groupBy("repo_full_name", "author_login").agg(_cnt().alias("commits"))


def top_committers_per_repo(commits: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most active authors of each repository (ties at the edge kept)."""
    ranked = rank_desc(author_commit_counts(commits), "commits", "author_rank", groups=["repo_full_name"])
    return ranked.where(F.col("author_rank") <= k)


def repo_bus_factor(commits: DataFrame) -> DataFrame:
    """Per repository: fewest authors who together wrote at least half of its authored commits.

    Computed from the histogram of per-author commit counts, so a repository
    with many authors costs only its number of distinct counts.
    """
    per_author = author_commit_counts(commits)
    hist = per_author.groupBy("repo_full_name", "commits").agg(_cnt().alias("m"))
    desc = Window.partitionBy("repo_full_name").orderBy(F.col("commits").desc())
    before = desc.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy("repo_full_name")
    blocks = hist.select(
        "repo_full_name", "commits", "m",
        F.coalesce(F.sum(F.col("commits") * F.col("m")).over(before), F.lit(0)).alias("s_before"),
        F.coalesce(F.sum("m").over(before), F.lit(0)).alias("a_before"),
        F.sum(F.col("commits") * F.col("m")).over(total).alias("authored"),
    )
    # The block where the running total first reaches half holds the answer.
    needed = F.ceil((F.col("authored") - 2 * F.col("s_before")) / (2 * F.col("commits")))
    crossing = blocks.where((2 * F.col("s_before") < F.col("authored")) & (2 * (F.col("s_before") + F.col("m") * F.col("commits")) >= F.col("authored")))
    factor = crossing.select("repo_full_name", "authored", (F.col("a_before") + needed).cast("long").alias("bus_factor"))
    top = per_author.groupBy("repo_full_name").agg(
        F.min(F.struct((-F.col("commits")).alias("neg"), F.col("author_login"))).alias("_top"),
        _cnt().alias("authors"),
    )
    return factor.join(top, "repo_full_name").select(
        "repo_full_name",
        F.col("authored").cast("long").alias("authored_commits"),
        F.col("authors").cast("long"),
        "bus_factor",
        F.col("_top.author_login").alias("top_author"),
        (-F.col("_top.neg") / F.col("authored")).alias("top_author_share"),
    )


def first_time_contributors(commits: DataFrame, since: date) -> DataFrame:
    """Authors whose first commit to a repository is on or after ``since``."""
    firsts = commits.where(F.col("author_login").isNotNull()).groupBy("repo_full_name", "author_login").agg(
        F.min("author_date").alias("first_commit_at")
    )
    return firsts.where(F.col("first_commit_at") >= F.lit(since).cast("timestamp_ntz"))


def bot_activity_share(commits: DataFrame, bot_suffix: str = "[bot]") -> DataFrame:
    """Per repository: commits, those authored by bot accounts, and their share."""
    bot = F.coalesce(F.col("author_login").endswith(bot_suffix), F.lit(False))
    out = commits.groupBy("repo_full_name").agg(_cnt().alias("commits"), F.count_if(bot).alias("bot_commits"))
    return out.withColumn("bot_share", F.col("bot_commits") / F.col("commits"))


def commit_hour_heatmap(commits: DataFrame) -> DataFrame:
    """Commits by weekday (Sunday 0) and hour of authoring."""
    return commits.groupBy(
        (F.dayofweek("author_date") - 1).alias("day_of_week"), F.hour("author_date").alias("hour_of_day")
    ).agg(_cnt().alias("commits"))


def commit_type_breakdown(commits: DataFrame) -> DataFrame:
    """Monthly commits by the change type stated at the start of the message."""
    return commits.groupBy(month_start(F.col("author_date")).alias("month"), commit_type(F.col("message")).alias("commit_type")).agg(
        _cnt().alias("commits")
    )


def late_commit_report(raw_commits: DataFrame, commits: DataFrame) -> DataFrame:
    """Per export file after the first: commits first exported there with an author date at or
    before the largest author date of all earlier files, which a high-water-mark load skips.
    """
    per_file = raw_commits.groupBy("export_file").agg(F.max(F.when(F.col("sha").isNotNull(), F.col("author_date"))).alias("_max"))
    earlier = Window.orderBy("export_file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per export file: a window over the file list, not over rows.
    marks = per_file.select("export_file", F.max("_max").over(earlier).alias("mark"), _cnt().over(earlier).alias("before")).where("before > 0")
    late = commits.join(marks, "export_file").where(F.col("author_date") <= F.col("mark")).groupBy("export_file").agg(
        _cnt().alias("late_commits"), F.min("author_date").alias("oldest_late_at")
    )
    return marks.join(late, "export_file", "left").select(
        "export_file", F.coalesce("late_commits", F.lit(0)).cast("long").alias("late_commits"), "oldest_late_at"
    )


# ---------------------------------------------------------------- contributors


def contributor_monthly_active(commits: DataFrame, prs: DataFrame) -> DataFrame:
    """Distinct active logins per month as commit authors, pull-request authors, or either."""
    acts = commits.where(F.col("author_login").isNotNull()).select(
        month_start(F.col("author_date")).alias("month"), F.col("author_login").alias("login"), F.lit(True).alias("c"), F.lit(False).alias("p")
    ).unionByName(
        prs.where(F.col("user_login").isNotNull()).select(
            month_start(F.col("created_at")).alias("month"), F.col("user_login").alias("login"), F.lit(False).alias("c"), F.lit(True).alias("p")
        )
    )
    per_login = acts.groupBy("month", "login").agg(F.max("c").alias("c"), F.max("p").alias("p"))
    return per_login.groupBy("month").agg(
        F.count_if("c").alias("active_committers"), F.count_if("p").alias("active_pr_authors"), _cnt().alias("active_contributors")
    )


def contributor_retention_cohorts(commits: DataFrame) -> DataFrame:
    """Commit authors grouped by the month of their first commit, active again ``m`` months later."""
    active = commits.where(F.col("author_login").isNotNull()).select("author_login", month_start(F.col("author_date")).alias("month")).distinct()
    cohort = active.groupBy("author_login").agg(F.min("month").alias("cohort_month"))
    offsets = active.join(cohort, "author_login").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"), "author_login"
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(_cnt().alias("active_logins"))
    sizes = cohort.groupBy("cohort_month").agg(_cnt().alias("cohort_size"))
    last = active.select(F.max("month")).scalar()
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last, F.col("cohort_month")).cast("int"))).alias("month_offset"),
    )
    return grid.join(counts, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", "month_offset", "cohort_size", F.coalesce("active_logins", F.lit(0)).cast("long").alias("active_logins")
    )


# ---------------------------------------------------------------- repositories


def activity_rollup_language_month(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Commits and active repositories by language and month, with subtotals and a grand total.

    ``grouping_level`` is 0 for (language, month), 1 per language, 2 per month
    and 3 overall.  Commits are counted per repository and month before the
    join with the repositories.
    """
    monthly = commits.groupBy("repo_full_name", month_start(F.col("author_date")).alias("month")).agg(_cnt().alias("n"))
    langs = repos.select(F.col("full_name").alias("repo_full_name"), F.coalesce("language", F.lit("Unknown")).alias("language"))
    joined = monthly.join(langs, "repo_full_name")
    return joined.cube("language", "month").agg(
        F.grouping_id("language", "month").cast("int").alias("grouping_level"),
        F.sum("n").cast("long").alias("commits"),
        F.count_distinct("repo_full_name").alias("repositories"),
    ).select("language", "month", "grouping_level", "commits", "repositories")


def owner_summary(repos: DataFrame, commits: DataFrame, since: date) -> DataFrame:
    """Per owner: current repositories, archived ones, total stars and recently active ones."""
    active = commits.where(F.col("author_date") >= F.lit(since).cast("timestamp_ntz")).select(
        F.col("repo_full_name").alias("full_name")
    ).distinct().withColumn("_active", F.lit(True))
    joined = repos.join(active, "full_name", "left")
    return joined.groupBy("owner_login").agg(
        _cnt().alias("repositories"),
        F.count_if(F.col("archived") == F.lit(True)).alias("archived_repositories"),
        F.sum("stargazers_count").cast("long").alias("total_stars"),
        F.count_if(F.col("_active").isNotNull()).alias("active_repositories"),
    )


def stale_repositories(repos: DataFrame, commits: DataFrame, since: date) -> DataFrame:
    """Unarchived current repositories without a commit authored on or after ``since``."""
    per_repo = commits.groupBy(F.col("repo_full_name").alias("full_name")).agg(
        F.max("author_date").alias("last_commit_at"),
        F.max(F.col("author_date") >= F.lit(since).cast("timestamp_ntz")).alias("_recent"),
    )
    live = repos.where(F.col("archived") == F.lit(False))
    joined = live.join(per_repo, "full_name", "left")
    return joined.where(F.coalesce("_recent", F.lit(False)) == F.lit(False)).select(
        F.col("full_name").alias("repo_id"), "last_commit_at", "pushed_at"
    )


def orphan_activity(tables: dict[str, DataFrame], raw_repos: DataFrame) -> DataFrame:
    """Activity rows naming a repository absent from the repository exports, per table and name.

    ``case_match`` tells whether some exported name equals it ignoring case.
    Rows are counted per name before any join.
    """
    names = raw_repos.select("full_name").distinct()
    exact = names.select(F.col("full_name").alias("repo_full_name"))
    lowered = names.select(F.lower("full_name").alias("_lower")).distinct().withColumn("case_match", F.lit(True))
    parts = None
    for table, df in tables.items():
        counts = df.groupBy("repo_full_name").agg(_cnt().alias("row_count")).withColumn("table_name", F.lit(table))
        parts = counts if parts is None else parts.unionByName(counts)
    orphans = parts.join(exact, "repo_full_name", "left_anti")
    flagged = orphans.join(lowered, F.lower(orphans["repo_full_name"]) == lowered["_lower"], "left")
    return flagged.select("table_name", "repo_full_name", "row_count", F.coalesce("case_match", F.lit(False)).alias("case_match"))


def weekly_activity_rollup(fact: DataFrame) -> DataFrame:
    """Weekly (Monday-based) activity per repository from the daily fact."""
    return fact.groupBy("repo_id", week_start(F.col("activity_date")).alias("week_start")).agg(
        *[F.sum(c).cast("long").alias(o) for c, o in [
            ("commits_count", "commits"), ("prs_opened", "prs_opened"), ("prs_merged", "prs_merged"),
            ("issues_opened", "issues_opened"), ("issues_closed", "issues_closed"),
        ]],
        _cnt().alias("active_days"),
    )


def language_leaderboard(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` scored repositories within each language (ties at the edge kept)."""
    ranked = rank_desc(scores.select("language", "repo_id", "score_global"), "score_global", "language_rank", groups=["language"])
    return ranked.where(F.col("language_rank") <= k)


def weekly_dates(first: date, last: date) -> list[date]:
    """Every seventh day from ``first`` up to ``last``."""
    out, day = [], first
    while day <= last:
        out.append(day)
        day += timedelta(days=7)
    return out



def activity_streaks(commits: DataFrame, as_of: date) -> DataFrame:
    """Per repository: active days, the longest run of consecutive commit days and the run ending at ``as_of``.

    Gaps and islands over the distinct commit dates: a date minus its rank
    within the repository is constant along a run.  Ties between equally
    long runs go to the earliest.  The window runs over one row per
    repository and active day.
    """
    days = commits.select("repo_full_name", F.to_date("author_date").alias("day")).distinct()
    ranked = days.withColumn("_island", F.date_sub("day", F.row_number().over(Window.partitionBy("repo_full_name").orderBy("day"))))
    runs = ranked.groupBy("repo_full_name", "_island").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("days")
    )
    return runs.groupBy("repo_full_name").agg(
        F.sum("days").cast("long").alias("active_days"),
        F.max("days").alias("longest_streak_days"),
        F.min(F.struct((-F.col("days")).alias("neg"), F.col("start_day"))).getField("start_day").alias("longest_streak_start"),
        F.coalesce(F.max(F.when(F.col("end_day") == as_date(as_of), F.col("days"))), F.lit(0)).cast("long").alias("current_streak_days"),
    )


def open_time_survival(pull_requests: DataFrame, issues: DataFrame, as_of: date) -> DataFrame:
    """Share of pull requests and issues still open after so many days, per repository (Kaplan and Meier, 1958).

    Items that are still open count as long as they have been watched, which a
    mean of close times leaves out.  Takes one row per item; those created
    after ``as_of``, or closed at or before their creation, are left out.
    """
    columns = ["repo_full_name", "created_at", "closed_at"]
    items = pull_requests.select(*columns, F.lit("pull_request").alias("item_type")).unionByName(issues.select(*columns, F.lit("issue").alias("item_type")))
    items = items.where((F.to_date("created_at") <= F.lit(as_of)) & (F.col("closed_at").isNull() | (F.col("closed_at") > F.col("created_at"))))
    closed = F.coalesce(F.to_date("closed_at") <= F.lit(as_of), F.lit(False))
    lasted = F.datediff(F.when(closed, F.to_date("closed_at")).otherwise(F.lit(as_of)), F.to_date("created_at")).cast("long")
    group = ["repo_full_name", "item_type"]
    days = items.groupBy(*group, lasted.alias("days")).agg(F.count(F.lit(1)).alias("_n"), F.count_if(closed).alias("closed"))
    longest = Window.partitionBy(*group).orderBy(F.desc("days"))
    at_risk = days.withColumn("at_risk", F.sum("_n").over(longest)).where("closed > 0")
    upto = Window.partitionBy(*group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(*group, "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(upto).alias("open_share"))
