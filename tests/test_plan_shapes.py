"""Physical-plan properties the jobs rely on at scale (static plans, adaptive execution off)."""

import pytest
from framepress.plans import batch_jobs, manifest_jobs, report_jobs, status_jobs, transcript_jobs

READ_ONLY_JOBS = [
    *[getattr(manifest_jobs, n) for n in ("manifest_violations", "manifest_dedup", "exclusion_reasons", "seed_summary",
                                           "unanalyzed_diff", "duration_filter")],
    *[getattr(transcript_jobs, n) for n in ("word_panel", "sentence_panel", "transcript_text", "speech_rate_per_file",
                                             "approx_distinct_words", "silence_gaps_per_file", "inline_word_panel")],
    *[getattr(status_jobs, n) for n in ("artifact_inventory", "resume_actions", "frame_count_check", "orphan_artifacts",
                                         "video_lookup", "split_object_uris")],
    *[getattr(report_jobs, n) for n in ("status_counts", "failure_summary", "storage_by_kind", "batch_turnaround",
                                         "state_violations", "done_batch_videos", "recent_done_videos")],
    *[getattr(batch_jobs, n) for n in ("latest_operation_state", "batch_membership", "reconcile_results",
                                        "batch_failure_cascade", "poll_summary", "transcript_source")],
]


@pytest.fixture()
def static_plans(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", old)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(p: str) -> int:
    return sum(p.count(f"Exchange {k}") for k in ("hashpartitioning", "rangepartitioning", "SinglePartition", "RoundRobin"))


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_products(static_plans, data_root, job):
    p = plan(job(static_plans, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("name", ["word_panel", "sentence_panel", "transcript_text", "speech_rate_per_file",
                                  "silence_gaps_per_file"])
def test_transcript_tables_need_one_exchange(static_plans, data_root, name):
    assert exchanges(plan(getattr(transcript_jobs, name)(static_plans, f"{data_root}/sf0.01"))) == 1


def test_manifest_classification_combines_map_side(static_plans, data_root):
    p = plan(manifest_jobs.exclusion_reasons(static_plans, f"{data_root}/sf0.01"))
    assert exchanges(p) == 1
    lines = p.splitlines()
    i = next(k for k, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("HashAggregate" in line or "ObjectHashAggregate" in line or "SortAggregate" in line for line in lines[i + 1:])


def test_listing_join_drops_frames_before_shuffle(static_plans, data_root):
    static_plans.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(status_jobs.artifact_inventory(static_plans, f"{data_root}/sf0.01"))
    finally:
        static_plans.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "NOT RLIKE(path" in p


def test_transcripts_are_not_shuffled_to_class_members(static_plans, data_root):
    for job in (batch_jobs.reconcile_results, batch_jobs.transcript_source):
        tree = job(static_plans, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan()
        todo, shuffled = [tree], []
        while todo:
            node = todo.pop()
            if node.nodeName() == "Exchange":
                shuffled.append(node.schema().simpleString())
            todo += [node.children().apply(i) for i in range(node.children().size())]
        assert shuffled and not any("alternatives" in s for s in shuffled)


def test_sentences_are_cut_without_sorting_words(static_plans, data_root):
    p = plan(transcript_jobs.sentence_panel(static_plans, f"{data_root}/sf0.01"))
    assert "Window" not in p and "posexplode" not in p
