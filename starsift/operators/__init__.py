"""DataFrame -> DataFrame operators of both detectors.

Archive-detector operators carry a ``target_repo`` column in every grouping and
join key, so one plan scores one target or many, each over its own shard range.
"""
