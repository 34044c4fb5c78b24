"""Declared schemas of every input table; inputs are never inferred."""

from pyspark.sql import types as T

ARCHIVE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("actor_avatar_url", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("org_login", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_EVENTS.fields]

ARCHIVE_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REPO_STARS = T.StructType(
    [
        T.StructField("repo", T.StringType()),
        T.StructField("user_login", T.StringType()),
        T.StructField("starred_at", T.TimestampType()),
    ]
)

USER_PROFILES = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("bio", T.StringType()),
        T.StructField("blog", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("following", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("hireable", T.BooleanType()),
        T.StructField("public_gists", T.LongType()),
        T.StructField("public_repos", T.LongType()),
        T.StructField("starred_url", T.StringType()),
        T.StructField("subscriptions_url", T.StringType()),
        T.StructField("twitter_username", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("raw_data", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
PROFILE_COLUMNS = [f.name for f in USER_PROFILES.fields]

REVIEWED_ACCOUNTS = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

SCAN_TARGETS = T.StructType(
    [
        T.StructField("target_repo", T.StringType()),
        T.StructField("start_day", T.DateType()),
        T.StructField("end_day", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "archive_events": ARCHIVE_EVENTS,
    "archive_lines": ARCHIVE_LINES,
    "repo_stars": REPO_STARS,
    "user_profiles": USER_PROFILES,
    "reviewed_accounts": REVIEWED_ACCOUNTS,
    "scan_targets": SCAN_TARGETS,
}
