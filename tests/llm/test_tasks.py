from leadsieve.llm.tasks import cached_for_stage, map_partitions


def test_worker_cache_is_scoped_to_one_stage(spark):
    def count_cache_uses(batches):
        from leadsieve.llm import tasks

        cached_batches = cached_for_stage(list)
        cached_batches.extend(batches)
        yield {"uses": [len(cached_batches)], "stages": [len(tasks._stage_cache)]}

    def count_cached_stages(batches):
        from leadsieve.llm import tasks

        yield {"stages": [len(tasks._stage_cache) for _ in batches]}

    df = spark.range(0, 64, 1, 64)
    cache_stats = map_partitions(
        df, count_cache_uses, "uses bigint, stages bigint"
    ).collect()
    assert max(row.uses for row in cache_stats) > 1 and {
        row.stages for row in cache_stats
    } == {1}
    assert {
        row.stages
        for row in map_partitions(df, count_cached_stages, "stages bigint").collect()
    } == {0}
