"""Release gating: regression-case contract checks, per-version release checks and decisions,
issue candidates and the sign-off checklist.

Every input reduces to a few rows per model version before it is joined, so a
verdict never needs the rows themselves on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskqa import specs
from riskqa.functions.values import clean_double


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def contract_regression(cases: DataFrame, bounds: dict, features=specs.FEATURES) -> DataFrame:
    """Per case type: cases, matched cases and whether all matched; ``contract_ok`` over the whole table.
    A case is accepted when every feature is present and inside its inclusive serving bound."""
    accepted = F.lit(True)
    for f in features:
        v = clean_double(F.col(f))
        ok = v.isNotNull()
        if f in bounds:
            ok = ok & (v >= F.lit(bounds[f][0])) & (v <= F.lit(bounds[f][1]))
        accepted = accepted & F.coalesce(ok, F.lit(False))
    matched = accepted == (F.col("expected_contract") == F.lit("pass"))
    per = cases.groupBy("case_type").agg(
        F.count(F.lit(1)).alias("cases"), F.sum(matched.cast("long")).alias("matched")
    )
    overall = per.agg(F.coalesce(F.bool_and(F.col("cases") == F.col("matched")), F.lit(True)).alias("contract_ok"))
    return _one(per).join(_one(overall), "_one").select(
        "case_type", "cases", F.col("matched").cast("long"), (F.col("cases") == F.col("matched")).alias("all_match"), "contract_ok"
    )


def decision_flips(decisions: DataFrame, by: str, old: str, new: str) -> DataFrame:
    """Per value of ``by``, null included: requests, those that the ``old`` and the ``new`` decision call high-risk, and those that turn."""
    was, is_now = F.col(old) == specs.POSITIVE, F.col(new) == specs.POSITIVE
    return decisions.groupBy(by).agg(
        F.count("*").alias("requests"),
        F.count_if(was).alias("old_high"),
        F.count_if(is_now).alias("new_high"),
        F.count_if(~was & is_now).alias("turned_high"),
        F.count_if(was & ~is_now).alias("turned_low"),
    )


def version_runs(runs: DataFrame) -> DataFrame:
    """The latest-started run tagged with each model version."""
    tagged = runs.filter(F.col("tags")["model_version"].isNotNull())
    return tagged.groupBy(F.col("tags")["model_version"].alias("model_version")).agg(
        F.max_by("run_name", "started_at").alias("run_name")
    )


CHECKS = ("precision", "recall", "error_rate", "latency", "contract")


def release_checks(contracts: DataFrame, runs: DataFrame, run_metrics: DataFrame, current_snapshot: DataFrame,
                   contract_ok: DataFrame, limits: dict) -> DataFrame:
    """One row per (model version, check) with observed value, criterion and result, in check order."""
    lim = {**specs.RELEASE_LIMITS, **(limits or {})}
    base = contracts.select("model_version").join(version_runs(runs), "model_version", "left")
    base = base.join(run_metrics.select("run_name", "precision", "recall"), "run_name", "left")
    base = base.join(current_snapshot.select("model_version", "error_rate", "average_latency_ms"), "model_version", "left")
    base = _one(base).join(_one(contract_ok.select(F.first("contract_ok").alias("contract_ok"))), "_one", "left")
    rows = [
        ("precision", F.col("precision"), f">= {lim['minimum_precision']}", F.col("precision") >= lim["minimum_precision"]),
        ("recall", F.col("recall"), f">= {lim['minimum_recall']}", F.col("recall") >= lim["minimum_recall"]),
        ("error_rate", F.coalesce("error_rate", F.lit(0.0)), f"<= {lim['maximum_error_rate']}",
         F.coalesce("error_rate", F.lit(0.0)) <= lim["maximum_error_rate"]),
        ("latency", F.coalesce("average_latency_ms", F.lit(0.0)), f"<= {lim['maximum_latency_average_ms']}",
         F.coalesce("average_latency_ms", F.lit(0.0)) <= lim["maximum_latency_average_ms"]),
        ("contract", F.when(F.coalesce("contract_ok", F.lit(False)), 1.0).otherwise(0.0), "== 1",
         F.coalesce("contract_ok", F.lit(False))),
    ]
    structs = [
        F.struct(F.lit(name).alias("check"), F.lit(i + 1).alias("seq"), obs.cast("double").alias("observed"),
                 F.lit(crit).alias("criterion"), F.coalesce(ok, F.lit(False)).alias("passed"))
        for i, (name, obs, crit, ok) in enumerate(rows)
    ]
    return base.select("model_version", F.inline(F.array(*structs))).select(
        "model_version", "check", F.col("seq").cast("int"), "observed", "criterion", "passed"
    )


def release_decision(checks: DataFrame, live_ok: bool | None = None) -> DataFrame:
    """Approve only with no failed check and no open risk; an unknown live check is an open risk."""
    failed = F.transform(
        F.filter(F.sort_array(F.collect_list(F.struct("seq", "check", "passed"))), lambda c: ~c["passed"]),
        lambda c: c["check"],
    )
    out = checks.groupBy("model_version").agg(failed.alias("failed_checks"))
    if live_ok is None:
        risks = F.array(F.lit("live_check_unverified"))
    else:
        risks = F.array().cast("array<string>")
        if not live_ok:
            out = out.withColumn("failed_checks", F.concat("failed_checks", F.array(F.lit("live_check"))))
    out = out.withColumn("open_risks", risks)
    decision = F.when((F.size("failed_checks") == 0) & (F.size("open_risks") == 0), F.lit("approve")).otherwise(F.lit("conditional_hold"))
    return out.select("model_version", decision.alias("decision"), "failed_checks", "open_risks")


ISSUE_OWNERS = {
    "input_case_mix_shift": ("data-engineering", "review the shifted inputs against the baseline population"),
    "prediction_shift": ("model-owners", "compare predicted positive rates by segment and recheck the threshold"),
    "api_validation": ("serving-platform", "inspect the failed requests and the client payload contract"),
    "service_latency": ("serving-platform", "profile the serving stages of slow requests"),
}


def issue_candidates(shifted_features: DataFrame, shift: DataFrame, deltas: DataFrame, first_failure: DataFrame,
                     limits: dict) -> DataFrame:
    """Causes that hold, each with evidence, owner and next action.

    ``shifted_features`` has (feature, _order, shifted); ``shift`` one score_shift row;
    ``deltas`` one compare_snapshots row; ``first_failure`` one row with ``request_id``.
    """
    lim = {**specs.SNAPSHOT_LIMITS, **(limits or {})}
    flagged = shifted_features.agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("shifted"), F.struct("_order", "feature")))),
                                 lambda s: s["feature"]), ",").alias("_features")
    )
    row = (
        _one(flagged)
        .join(_one(shift.select("positive_rate_delta")), "_one")
        .join(_one(deltas.select("error_rate_delta", "latency_delta_ms")), "_one")
        .join(_one(first_failure.select(F.col("request_id").alias("_first"))), "_one", "left")
    )

    def cause(name: str, holds: Column, evidence: Column) -> Column:
        owner, action = ISSUE_OWNERS[name]
        return F.when(holds, F.struct(F.lit(name).alias("cause"), evidence.alias("evidence"),
                                      F.lit(owner).alias("owner"), F.lit(action).alias("next_action")))

    causes = F.array_compact(F.array(
        cause("input_case_mix_shift", F.col("_features") != "", F.col("_features")),
        cause("prediction_shift", F.col("positive_rate_delta") > lim["positive_rate_delta"],
              F.format_string("positive_rate_delta=%.4f", F.col("positive_rate_delta"))),
        cause("api_validation", F.col("error_rate_delta") > lim["error_rate_delta"], F.coalesce(F.col("_first"), F.lit("-"))),
        cause("service_latency", F.col("latency_delta_ms") > lim["latency_delta_ms"],
              F.format_string("latency_delta_ms=%.3f", F.col("latency_delta_ms"))),
    ))
    return row.select(F.inline(causes))


SIGNOFF_ITEMS = ("input_drift", "prediction_shift", "validation_failures", "latency", "live_evidence", "decision")


def release_signoff(shifted_features: DataFrame, shift: DataFrame, deltas: DataFrame, decisions: DataFrame,
                    limits: dict, live_ok: bool | None = None) -> DataFrame:
    """A status per sign-off item, the completion rate, the sorted blocking statuses and readiness."""
    lim = {**specs.SNAPSHOT_LIMITS, **(limits or {})}
    flags = shifted_features.agg(F.coalesce(F.bool_or("shifted"), F.lit(False)).alias("_drift"))
    held = decisions.agg(F.coalesce(F.bool_or(F.col("decision") == "conditional_hold"), F.lit(False)).alias("_held"))
    row = (
        _one(flags).join(_one(shift.select("positive_rate_delta")), "_one")
        .join(_one(deltas.select("error_rate_delta", "latency_delta_ms")), "_one").join(_one(held), "_one")
    )

    def pf(bad: Column) -> Column:
        return F.when(bad, F.lit("fail")).otherwise(F.lit("pass"))

    live = F.lit("unverified") if live_ok is None else F.lit("pass" if live_ok else "fail")
    statuses = [
        pf(F.col("_drift")),
        pf(F.col("positive_rate_delta") > lim["positive_rate_delta"]),
        pf(F.col("error_rate_delta") > lim["error_rate_delta"]),
        pf(F.col("latency_delta_ms") > lim["latency_delta_ms"]),
        live,
        F.when(F.col("_held"), F.lit("hold")).otherwise(F.lit("pass")),
    ]
    arr = F.array(*statuses)
    completion = F.size(F.filter(arr, lambda s: s == "pass")) / F.lit(float(len(SIGNOFF_ITEMS)))
    blocking = F.sort_array(F.array_distinct(F.filter(arr, lambda s: s.isin("fail", "hold", "unverified"))))
    items = F.array(*[F.struct(F.lit(n).alias("item"), s.alias("status")) for n, s in zip(SIGNOFF_ITEMS, statuses)])
    return row.select(F.inline(items), completion.alias("completion_rate"), blocking.alias("blocking")).withColumn(
        "ready", F.size("blocking") == 0
    )
