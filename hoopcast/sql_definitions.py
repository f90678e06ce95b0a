"""The reports' results stated in SQL (DuckDB dialect) over the raw feeds.

Each statement is an independent, plain definition of what a report returns,
written against views named like the feeds (``scoreboard_feed``,
``boxscore_feed``, ``player_feed``, ``team_feed``, ``scaler_params``,
``network_params``). The test suite runs them with DuckDB and compares the
results with the Spark plans; they are not used to compute anything.
"""

from __future__ import annotations

# Stored games and lines as the loads keep them: per key, the earliest fetch
# among rows that pass the checks.
STORED_TABLES_CTE = r"""
sb AS (
  SELECT *,
         CASE WHEN regexp_matches(GAME_DATE_EST, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(GAME_DATE_EST, 1, 10), '%Y-%m-%d') AS DATE)
         END AS game_date
  FROM scoreboard_feed
  WHERE __SB_FILTER__
),
games AS (
  SELECT game_id, game_date, season, home_team_id, away_team_id, status, fetched_at
  FROM (SELECT GAME_ID AS game_id, game_date, CAST(NULL AS VARCHAR) AS season,
               HOME_TEAM_ID AS home_team_id, VISITOR_TEAM_ID AS away_team_id,
               GAME_STATUS_TEXT AS status, fetched_at,
               row_number() OVER (PARTITION BY GAME_ID ORDER BY fetched_at) AS rn
        FROM sb WHERE game_date IS NOT NULL)
  WHERE rn = 1
),
box AS (
  SELECT *, regexp_replace(minutes, '^\s+|\s+$', '', 'g') AS m_text FROM boxscore_feed
  WHERE __BOX_FILTER__
),
box_parsed AS (
  SELECT *,
    CASE
      WHEN minutes IS NULL OR m_text = '' OR lower(m_text) = 'nan' THEN NULL
      WHEN strpos(m_text, ':') > 0 THEN
        CASE WHEN regexp_matches(substr(m_text, 1, strpos(m_text, ':') - 1),
                                 '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
              AND regexp_matches(substr(m_text, strpos(m_text, ':') + 1),
                                 '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
             THEN CAST(substr(m_text, 1, strpos(m_text, ':') - 1) AS DOUBLE)
                  + CAST(substr(m_text, strpos(m_text, ':') + 1) AS DOUBLE) / 60.0
        END
      WHEN regexp_matches(m_text, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
        THEN CAST(m_text AS DOUBLE)
    END AS minutes_value
  FROM box
),
lines AS (
  SELECT game_id, player_id, team_id, minutes, points, minutes_raw, fetched_at
  FROM (SELECT gameId AS game_id, personId AS player_id, teamId AS team_id,
               minutes_value AS minutes, points, minutes AS minutes_raw, fetched_at,
               row_number() OVER (PARTITION BY gameId, personId ORDER BY fetched_at) AS rn
        FROM box_parsed
        WHERE gameId IN (SELECT game_id FROM games) AND personId IN (SELECT id FROM player_feed))
  WHERE rn = 1
),
ctx AS (
  SELECT l.game_id, l.player_id, l.team_id, g.game_date, g.home_team_id, g.away_team_id,
         CASE WHEN l.team_id = g.home_team_id THEN 1 ELSE 0 END AS home_flag,
         CASE WHEN l.team_id = g.home_team_id THEN g.away_team_id ELSE g.home_team_id END
           AS opponent_team_id,
         l.minutes, l.points
  FROM lines l JOIN games g ON l.game_id = g.game_id
),
win AS (
  SELECT *,
    lag(game_date) OVER w AS prev_game_date,
    CAST(game_date - lag(game_date) OVER w AS INTEGER) AS rest_days,
    CAST(lag(points) OVER w AS DOUBLE) AS last_game_pts,
    lag(minutes) OVER w AS last_game_min,
    avg(points) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_pts_5,
    avg(points) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_pts_10,
    stddev_samp(points) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS pts_std_10,
    avg(minutes) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_min_5,
    avg(minutes) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_min_10,
    stddev_samp(minutes) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS min_std_10,
    CAST(lead(points) OVER w AS DOUBLE) AS next_points,
    lead(game_date) OVER w AS next_game_date
  FROM ctx
  WHERE game_date <= DATE '__AS_OF__'
  WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id)
)
"""

MODEL_INPUT_LIST = ("home_flag, rest_days, rolling_pts_5, rolling_pts_10, pts_std_10, "
                    "rolling_min_5, rolling_min_10, min_std_10, last_game_pts, last_game_min")


def stored_tables(as_of: str = "2026-02-01", visible_before: str | None = None,
                  requested: tuple[str, str] | None = None) -> str:
    """The common CTEs for one run date, seeing fetches before ``visible_before``
    (a UTC date) and, with ``requested``, only games requested in that range."""
    sb_filter, box_filter = ["TRUE"], ["TRUE"]
    if visible_before:
        sb_filter.append(f"fetched_at < TIMESTAMPTZ '{visible_before} 00:00:00+00'")
        box_filter.append(f"fetched_at < TIMESTAMPTZ '{visible_before} 00:00:00+00'")
    if requested:
        sb_filter.append(f"request_date BETWEEN '{requested[0]}' AND '{requested[1]}'")
    return (STORED_TABLES_CTE.replace("__SB_FILTER__", " AND ".join(sb_filter))
            .replace("__BOX_FILTER__", " AND ".join(box_filter))
            .replace("__AS_OF__", as_of).strip())


def _with(body: str, **options) -> str:
    return "WITH " + stored_tables(**options) + "\n" + body


TEAMS_SQL = """
SELECT id AS team_id, abbreviation AS team_abbr, full_name AS team_name FROM team_feed
"""

PLAYERS_SQL = """
SELECT id AS player_id, full_name AS player_name FROM player_feed
"""

STORED_GAMES_SQL = _with("""
SELECT game_id, game_date, season, home_team_id, away_team_id, status FROM games
""")

STORED_LINES_SQL = _with("""
SELECT game_id, player_id, team_id, minutes, points FROM lines
""")

MINUTES_TEXT_SQL = _with("""
SELECT minutes AS minutes_raw, any_value(minutes_value) AS minutes, count(*) AS n_rows
FROM box_parsed GROUP BY minutes
""")

GAME_DATE_TEXT_SQL = _with("""
SELECT GAME_DATE_EST AS date_raw, any_value(game_date) AS game_date,
       strftime(any_value(game_date), '%Y-%m-%d') AS game_date_text, count(*) AS n_rows
FROM sb GROUP BY GAME_DATE_EST
""")

KEY_RULE_COUNTS_SQL = _with("""
SELECT 'team_feed' AS table_name, 'null_key' AS rule,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS n_rows FROM team_feed
UNION ALL SELECT 'team_feed', 'repeated_key', CAST(count(*) - count(DISTINCT id) AS BIGINT)
  FROM team_feed
UNION ALL SELECT 'player_feed', 'null_key', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT)
  FROM player_feed
UNION ALL SELECT 'player_feed', 'repeated_key', CAST(count(*) - count(DISTINCT id) AS BIGINT)
  FROM player_feed
UNION ALL SELECT 'scoreboard_feed', 'null_key',
  CAST(count(*) FILTER (WHERE GAME_ID IS NULL) AS BIGINT) FROM sb
UNION ALL SELECT 'scoreboard_feed', 'null_game_date',
  CAST(count(*) FILTER (WHERE game_date IS NULL) AS BIGINT) FROM sb
UNION ALL SELECT 'scoreboard_feed', 'repeated_key',
  CAST(count(GAME_ID) - count(DISTINCT GAME_ID) AS BIGINT) FROM sb
UNION ALL SELECT 'boxscore_feed', 'null_key',
  CAST(count(*) FILTER (WHERE gameId IS NULL OR personId IS NULL) AS BIGINT) FROM boxscore_feed
UNION ALL SELECT 'boxscore_feed', 'repeated_key',
  CAST(count(*) FILTER (WHERE gameId IS NOT NULL AND personId IS NOT NULL)
       - count(DISTINCT (gameId, personId)) AS BIGINT) FROM boxscore_feed
""")

REFERENCE_FAILURES_SQL = _with("""
SELECT gameId AS game_id, personId AS player_id,
       CASE WHEN gameId NOT IN (SELECT game_id FROM games) THEN 'unknown_game'
            ELSE 'unknown_player' END AS reason,
       count(*) AS n_rows
FROM boxscore_feed
WHERE gameId NOT IN (SELECT game_id FROM games) OR personId NOT IN (SELECT id FROM player_feed)
GROUP BY gameId, personId
""")

GAME_CONTEXT_SQL = _with("""
SELECT game_id, player_id, team_id, game_date, home_team_id, away_team_id, home_flag,
       opponent_team_id, minutes, points FROM ctx
""")



def _all_dates(sql: str) -> str:
    return sql.replace("WHERE game_date <= DATE '2026-02-01'", "WHERE TRUE")


SNAPSHOT_COLUMNS = ("game_id, player_id, opponent_team_id, home_flag, rest_days, "
                    "rolling_pts_5, rolling_pts_10, pts_std_10, rolling_min_5, "
                    "rolling_min_10, min_std_10, last_game_pts, last_game_min")
GATE = "rolling_pts_10 IS NOT NULL AND pts_std_10 IS NOT NULL AND rolling_min_10 IS NOT NULL"


def point_in_time_sql(as_of: str) -> str:
    """The gated snapshot of ``as_of`` from fetches made before that date."""
    return _with(f"SELECT DATE '{as_of}' AS as_of_date, {SNAPSHOT_COLUMNS} FROM win "
                 f"WHERE {GATE}", as_of=as_of, visible_before=as_of)


REST_DAYS_SQL = _all_dates(_with("""
SELECT game_id, player_id, game_date, prev_game_date, rest_days FROM win
"""))

LAST_GAME_SQL = _all_dates(_with("""
SELECT game_id, player_id, last_game_pts, last_game_min FROM win
"""))

ROLLING_POINTS_SQL = _all_dates(_with("""
SELECT game_id, player_id, rolling_pts_5, rolling_pts_10, pts_std_10 FROM win
"""))

ROLLING_MINUTES_SQL = _all_dates(_with("""
SELECT game_id, player_id, rolling_min_5, rolling_min_10, min_std_10 FROM win
"""))

FEATURE_NULL_PROFILE_SQL = _with("""
SELECT count(*) AS n_rows,
       avg(CASE WHEN game_id IS NULL THEN 1.0 ELSE 0.0 END) AS null_game_id,
       avg(CASE WHEN player_id IS NULL THEN 1.0 ELSE 0.0 END) AS null_player_id,
       avg(CASE WHEN rolling_pts_10 IS NULL THEN 1.0 ELSE 0.0 END) AS null_rolling_pts_10,
       avg(CASE WHEN pts_std_10 IS NULL THEN 1.0 ELSE 0.0 END) AS null_pts_std_10,
       avg(CASE WHEN rolling_min_10 IS NULL THEN 1.0 ELSE 0.0 END) AS null_rolling_min_10,
       count(*) FILTER (WHERE rolling_pts_10 IS NOT NULL AND pts_std_10 IS NOT NULL
                        AND rolling_min_10 IS NOT NULL) AS n_passing
FROM win
""")

FEATURE_SNAPSHOT_SQL = _with("""
SELECT DATE '2026-02-01' AS as_of_date, game_id, player_id, opponent_team_id, home_flag,
       rest_days, rolling_pts_5, rolling_pts_10, pts_std_10, rolling_min_5, rolling_min_10,
       min_std_10, last_game_pts, last_game_min
FROM win
WHERE rolling_pts_10 IS NOT NULL AND pts_std_10 IS NOT NULL AND rolling_min_10 IS NOT NULL
""")

TRAINING_ROWS_SQL = _with(f"""
SELECT game_id, player_id, {MODEL_INPUT_LIST}, next_points, next_game_date
FROM win
WHERE next_points IS NOT NULL AND home_flag IS NOT NULL AND rest_days IS NOT NULL
  AND rolling_pts_5 IS NOT NULL AND rolling_pts_10 IS NOT NULL AND pts_std_10 IS NOT NULL
  AND rolling_min_5 IS NOT NULL AND rolling_min_10 IS NOT NULL AND min_std_10 IS NOT NULL
  AND last_game_pts IS NOT NULL AND last_game_min IS NOT NULL
""")

SAME_GAME_TRAINING_ROWS_SQL = _with(f"""
SELECT game_id, player_id, {MODEL_INPUT_LIST}, CAST(points AS DOUBLE) AS target_points,
       game_date AS target_date
FROM win
WHERE points IS NOT NULL AND home_flag IS NOT NULL AND rest_days IS NOT NULL
  AND rolling_pts_5 IS NOT NULL AND rolling_pts_10 IS NOT NULL AND pts_std_10 IS NOT NULL
  AND rolling_min_5 IS NOT NULL AND rolling_min_10 IS NOT NULL AND min_std_10 IS NOT NULL
  AND last_game_pts IS NOT NULL AND last_game_min IS NOT NULL
""")

LABEL_DATE_CUTOFF_SQL = TRAINING_ROWS_SQL.replace(
    f"SELECT game_id, player_id, {MODEL_INPUT_LIST}, next_points, next_game_date\nFROM win",
    "SELECT count(*) AS n_rows,\n"
    "       quantile_cont(CAST(next_game_date - DATE '1970-01-01' AS DOUBLE), 0.8) AS cutoff_day,\n"
    "       DATE '1970-01-01' + CAST(floor(quantile_cont(CAST(next_game_date - DATE '1970-01-01'"
    " AS DOUBLE), 0.8)) AS INTEGER) AS cutoff_date\nFROM win")

PLAYER_FORM_SQL = _all_dates(_with("""
, form AS (
  SELECT game_date AS feature_date, player_id,
    avg(points) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS pts_mean_3,
    stddev_samp(points) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS pts_std_3,
    avg(minutes) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS min_mean_3,
    avg(points) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS pts_mean_5,
    stddev_samp(points) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS pts_std_5,
    avg(minutes) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS min_mean_5,
    avg(points) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS pts_mean_10,
    stddev_samp(points) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS pts_std_10,
    avg(minutes) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS min_mean_10,
    CAST(count(CASE WHEN minutes > 0 THEN 1 END)
         OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS INTEGER) AS games_played_last_10,
    CAST(game_date - lag(game_date) OVER w AS INTEGER) AS days_since_last_game,
    row_number() OVER (PARTITION BY player_id, game_date ORDER BY game_id) AS day_rank
  FROM ctx
  WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id)
)
SELECT feature_date, player_id, pts_mean_3, pts_std_3, min_mean_3, pts_mean_5, pts_std_5,
       min_mean_5, pts_mean_10, pts_std_10, min_mean_10, games_played_last_10,
       days_since_last_game
FROM form WHERE day_rank = 1
""".lstrip().replace("\n, form", ", form", 1)))

LATE_BOXSCORES_SQL = _with("""
SELECT g.game_id, g.game_date, CAST(min(l.fetched_at) AS DATE) AS first_fetch_date,
       CAST(CAST(min(l.fetched_at) AS DATE) - g.game_date AS INTEGER) AS days_late,
       count(*) AS n_players
FROM games g JOIN lines l ON g.game_id = l.game_id
GROUP BY g.game_id, g.game_date
HAVING CAST(min(l.fetched_at) AS DATE) - g.game_date > 7
""")

STAT_CORRECTIONS_SQL = _with("""
, latest AS (
  SELECT gameId AS game_id, personId AS player_id,
         arg_max_null(points, fetched_at) AS latest_points,
         arg_max_null(minutes, fetched_at) AS latest_minutes,
         count(DISTINCT fetched_at) AS n_fetches
  FROM boxscore_feed GROUP BY gameId, personId
)
SELECT l.game_id, l.player_id, l.points AS stored_points, t.latest_points,
       l.minutes_raw AS stored_minutes, t.latest_minutes, t.n_fetches
FROM lines l JOIN latest t ON l.game_id = t.game_id AND l.player_id = t.player_id
WHERE l.points IS DISTINCT FROM t.latest_points
   OR l.minutes_raw IS DISTINCT FROM t.latest_minutes
""".lstrip().replace("\n, latest", ", latest", 1))

GAME_STATUS_CORRECTIONS_SQL = _with("""
, latest AS (
  SELECT GAME_ID AS game_id, max(fetched_at) AS latest_fetched_at,
         arg_max_null(GAME_STATUS_TEXT, fetched_at) AS latest_status,
         arg_max_null(game_date, fetched_at) AS latest_date
  FROM sb WHERE game_date IS NOT NULL GROUP BY GAME_ID
)
SELECT g.game_id, g.status AS stored_status, t.latest_status, g.game_date AS stored_date,
       t.latest_date, g.fetched_at AS stored_fetched_at, t.latest_fetched_at
FROM games g JOIN latest t ON g.game_id = t.game_id
WHERE g.status IS DISTINCT FROM t.latest_status OR g.game_date IS DISTINCT FROM t.latest_date
""".lstrip().replace("\n, latest", ", latest", 1))

QUARANTINE_SQL = _with("""
SELECT 'scoreboard' AS source, GAME_ID AS game_id, CAST(NULL AS BIGINT) AS player_id,
       fetched_at, 'bad_game_date' AS reason
FROM sb WHERE game_date IS NULL
UNION ALL
SELECT 'boxscore', gameId, personId, fetched_at,
       CASE WHEN gameId NOT IN (SELECT game_id FROM games) THEN 'unknown_game'
            ELSE 'unknown_player' END
FROM boxscore_feed
WHERE gameId NOT IN (SELECT game_id FROM games) OR personId NOT IN (SELECT id FROM player_feed)
UNION ALL
SELECT 'scoreboard', game_id, CAST(NULL AS BIGINT), fetched_at, 'empty_boxscore'
FROM games WHERE game_id NOT IN (SELECT game_id FROM lines)
""")

VALIDATE_BUNDLE_SQL = """
WITH s AS (
  SELECT model_version, count(*) AS n_features,
         string_agg(feature_name, ',' ORDER BY position) AS feature_order,
         count(*) = 10 AND count(DISTINCT position) = 10 AND min(position) = 0
           AND max(position) = 9 AND count(DISTINCT feature_name) = 10
           AND bool_and(feature_name IN ('home_flag', 'rest_days', 'rolling_pts_5',
                'rolling_pts_10', 'pts_std_10', 'rolling_min_5', 'rolling_min_10',
                'min_std_10', 'last_game_pts', 'last_game_min')) AS features_ok,
         bool_and(isfinite(mean) AND isfinite(scale) AND scale <> 0) AS s_finite
  FROM scaler_params GROUP BY model_version
), l AS (
  SELECT model_version, layer, count(*) AS units, count(DISTINCT unit) AS d, min(unit) AS umin,
         max(unit) AS umax, min(len(weights)) AS wmin, max(len(weights)) AS wmax,
         sum(len(weights) + 1) AS params,
         bool_and(isfinite(bias) AND list_bool_and(list_transform(weights, lambda x: isfinite(x))))
           AS finite
  FROM network_params GROUP BY model_version, layer
), e(layer, n_in, n_out) AS (
  VALUES ('dense_1', 10, 128), ('dense_2', 128, 64), ('dense_3', 64, 64),
         ('mu_head', 64, 1), ('logvar_head', 64, 1)
), n AS (
  SELECT l.model_version, sum(params) AS n_params,
         count(*) FILTER (WHERE e.layer IS NOT NULL AND units = n_out AND d = n_out
                          AND umin = 0 AND umax = n_out - 1 AND wmin = n_in
                          AND wmax = n_in) = 5 AND count(*) = 5 AS shapes_ok,
         bool_and(finite) AS n_finite
  FROM l LEFT JOIN e ON l.layer = e.layer GROUP BY l.model_version
)
SELECT coalesce(s.model_version, n.model_version) AS model_version,
       CAST(coalesce(s.n_features, 0) AS BIGINT) AS n_features, s.feature_order,
       coalesce(s.features_ok, false) AS features_ok,
       CAST(coalesce(n.n_params, 0) AS BIGINT) AS n_params,
       coalesce(n.shapes_ok, false) AS shapes_ok,
       coalesce(s.s_finite, true) AND coalesce(n.n_finite, true) AS finite_ok
FROM s FULL OUTER JOIN n ON s.model_version = n.model_version
"""

POINT_IN_TIME_SQL = point_in_time_sql("2025-12-15")

LATEST_FEATURES_SQL = f"""
WITH snaps AS (
  ({point_in_time_sql("2025-11-15")})
  UNION ALL ({point_in_time_sql("2025-12-15")})
  UNION ALL ({point_in_time_sql("2026-01-15")})
  UNION ALL ({point_in_time_sql("2026-02-15")})
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY as_of_date DESC) AS rn
  FROM snaps) WHERE rn = 1
"""

RECENT_DAYS_LINES_SQL = _with("""
SELECT game_id, player_id, team_id, minutes, points FROM lines
""", visible_before="2026-01-21", requested=("2026-01-13", "2026-01-19"))

UPSERTED_FEATURES_SQL = f"""
WITH stored AS (
  ({point_in_time_sql("2026-01-15")})
  UNION ALL
  (SELECT DATE '2026-02-01' AS as_of_date, {SNAPSHOT_COLUMNS}
   FROM ({point_in_time_sql("2026-01-25")}))
), batch AS (
  {_with(f"SELECT DATE '2026-02-01' AS as_of_date, {SNAPSHOT_COLUMNS} FROM win "
         f"WHERE {GATE} AND game_date >= DATE '2026-01-01'")}
)
SELECT * FROM batch
UNION ALL
SELECT s.* FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.as_of_date = s.as_of_date
                  AND b.game_id = s.game_id AND b.player_id = s.player_id)
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
c AS (SELECT quantile_cont(CAST(next_game_date - DATE '1970-01-01' AS DOUBLE), 0.8) AS cut
      FROM t)
SELECT game_id, player_id, next_game_date,
       CASE WHEN CAST(next_game_date - DATE '1970-01-01' AS DOUBLE) <= c.cut
            THEN 'train' ELSE 'validation' END AS split
FROM t, c
"""

SCALER_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
c AS (SELECT quantile_cont(CAST(next_game_date - DATE '1970-01-01' AS DOUBLE), 0.8) AS cut
      FROM t),
tr AS (SELECT t.* FROM t, c
       WHERE CAST(next_game_date - DATE '1970-01-01' AS DOUBLE) <= c.cut),
long AS (
  UNPIVOT (SELECT CAST(home_flag AS DOUBLE) AS home_flag, CAST(rest_days AS DOUBLE) AS rest_days,
                  rolling_pts_5, rolling_pts_10, pts_std_10, rolling_min_5, rolling_min_10,
                  min_std_10, last_game_pts, last_game_min FROM tr)
  ON COLUMNS(*) INTO NAME feature_name VALUE x
),
positions(position, feature_name) AS (
  VALUES (0, 'home_flag'), (1, 'rest_days'), (2, 'rolling_pts_5'), (3, 'rolling_pts_10'),
         (4, 'pts_std_10'), (5, 'rolling_min_5'), (6, 'rolling_min_10'), (7, 'min_std_10'),
         (8, 'last_game_pts'), (9, 'last_game_min')
)
SELECT p.position, p.feature_name, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long JOIN positions p USING (feature_name)
GROUP BY p.position, p.feature_name
"""

# Report name -> the statement that defines its result.
EXPECTED = {
    "load_teams": TEAMS_SQL,
    "load_rosters": PLAYERS_SQL,
    "load_games": STORED_GAMES_SQL,
    "load_boxscores": STORED_LINES_SQL,
    "backfill_games": STORED_LINES_SQL,
    "parse_minutes": MINUTES_TEXT_SQL,
    "normalize_game_dates": GAME_DATE_TEXT_SQL,
    "check_keys": KEY_RULE_COUNTS_SQL,
    "check_references": REFERENCE_FAILURES_SQL,
    "quarantine_bad_payloads": QUARANTINE_SQL,
    "join_game_context": GAME_CONTEXT_SQL,
    "rest_days": REST_DAYS_SQL,
    "last_game_stats": LAST_GAME_SQL,
    "rolling_points": ROLLING_POINTS_SQL,
    "rolling_minutes": ROLLING_MINUTES_SQL,
    "feature_null_profile": FEATURE_NULL_PROFILE_SQL,
    "training_set": TRAINING_ROWS_SQL,
    "training_set_same_game": SAME_GAME_TRAINING_ROWS_SQL,
    "date_cutoff": LABEL_DATE_CUTOFF_SQL,
    "player_form_daily": PLAYER_FORM_SQL,
    "late_boxscores": LATE_BOXSCORES_SQL,
    "stat_corrections": STAT_CORRECTIONS_SQL,
    "game_status_corrections": GAME_STATUS_CORRECTIONS_SQL,
    "validate_model_bundle": VALIDATE_BUNDLE_SQL,
    "latest_features": LATEST_FEATURES_SQL,
    "ingest_recent_days": RECENT_DAYS_LINES_SQL,
    "upsert_features": UPSERTED_FEATURES_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "fit_scaler": SCALER_SQL,
}


def expected_sql() -> dict[str, str]:
    """Report name -> DuckDB statement of its expected result."""
    return {name: sql.strip() for name, sql in EXPECTED.items()}


INJURY_AND_RECENCY_SQL = _with("""
, first_comment AS (
  SELECT gameId AS game_id, personId AS player_id, arg_min_null(comment, fetched_at) AS comment
  FROM boxscore_feed GROUP BY ALL
),
played AS (
  SELECT w.player_id, w.game_id, w.points, CASE WHEN w.minutes > 0 THEN w.minutes END AS played,
         coalesce(contains(lower(c.comment), 'injury'), false) AND coalesce(w.minutes <= 0, true) AS absent,
         row_number() OVER (PARTITION BY w.player_id ORDER BY w.game_date, w.game_id) AS n
  FROM win w JOIN first_comment c ON c.game_id = w.game_id AND c.player_id = w.player_id
),
past AS (
  SELECT a.game_id, a.player_id, a.n,
         count(*) FILTER (WHERE b.absent AND b.n >= a.n - 10) AS injuries_last_10,
         max(b.n) FILTER (WHERE b.absent) AS last_absence,
         sum(b.points * pow(0.5, (a.n - b.n) / 5.0))
           / sum(pow(0.5, (a.n - b.n) / 5.0)) FILTER (WHERE b.points IS NOT NULL) AS recent_pts
  FROM played a LEFT JOIN played b ON b.player_id = a.player_id AND b.n < a.n
  GROUP BY a.game_id, a.player_id, a.n
),
stretches AS (
  SELECT p.game_id, p.player_id, avg(b.played) FILTER (WHERE b.n > p.last_absence) AS minutes_since,
         list_avg(list(b.played ORDER BY b.n DESC)
                  FILTER (WHERE b.n < p.last_absence AND b.played IS NOT NULL)[1:10]) AS minutes_before
  FROM past p JOIN played b ON b.player_id = p.player_id AND b.n < p.n
  GROUP BY p.game_id, p.player_id
)
SELECT game_id, player_id, CAST(injuries_last_10 AS INTEGER) AS injuries_last_10,
       CAST(n - last_absence AS INTEGER) AS games_since_injury,
       CASE WHEN last_absence IS NOT NULL THEN minutes_since / minutes_before END AS minutes_ratio, recent_pts
FROM past LEFT JOIN stretches USING (game_id, player_id)
""".lstrip())

# Exact counts; the report estimates them.
FETCH_DAY_OVERLAP_SQL = """
WITH fetched AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS d, gameId, personId FROM boxscore_feed),
days AS (SELECT d, count(*) AS n FROM fetched GROUP BY d),
both_days AS (
  SELECT a.d AS first_date, b.d AS second_date, count(*) AS n
  FROM fetched a JOIN fetched b ON a.gameId = b.gameId AND a.personId = b.personId AND a.d < b.d
  GROUP BY ALL
)
SELECT a.d AS first_date, b.d AS second_date, a.n AS lines_first, b.n AS lines_second,
       coalesce(s.n, 0) AS lines_shared, b.n - coalesce(s.n, 0) AS lines_new
FROM days a JOIN days b ON a.d < b.d
LEFT JOIN both_days s ON s.first_date = a.d AND s.second_date = b.d
"""


# ------------------------------------------------------------------ network
FEATURE_CASE = ("CASE s.feature_name " + " ".join(
    f"WHEN '{n}' THEN CAST(r.{n} AS DOUBLE)" for n in MODEL_INPUT_LIST.split(", "))
    + " END")


def _relu(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} > 0 THEN {x} ELSE 0.0 END"


def network_sql(rows: str, version: str) -> str:
    """CTEs ``net_out`` (game_id, player_id, mu_pts, log_var) for rows of CTE ``rows``.

    Each dense layer is a join of the rows with the layer's units and a list
    inner product. Rows with a NULL input have no output row here (callers
    left-join, giving NULL outputs).
    """
    def layer(name: str, src: str, dst: str) -> str:
        x = "n.bias + list_inner_product(n.weights, p.h)"
        return (f"{dst} AS (SELECT p.game_id, p.player_id, list({_relu(x)} ORDER BY n.unit) AS h "
                f"FROM {src} p JOIN network_params n ON n.model_version = '{version}' "
                f"AND n.layer = '{name}' GROUP BY p.game_id, p.player_id)")

    def head(name: str) -> str:
        return (f"(SELECT n.bias + list_inner_product(n.weights, p.h) FROM network_params n "
                f"WHERE n.model_version = '{version}' AND n.layer = '{name}' AND n.unit = 0)")

    lv = head("logvar_head")
    return f""",
net_z AS (
  SELECT r.game_id, r.player_id,
         list(({FEATURE_CASE} - s.mean) / s.scale ORDER BY s.position) AS h
  FROM {rows} r JOIN scaler_params s ON s.model_version = '{version}'
  GROUP BY r.game_id, r.player_id
  HAVING NOT bool_or(({FEATURE_CASE}) IS NULL)
),
{layer("dense_1", "net_z", "net_h1")},
{layer("dense_2", "net_h1", "net_h2")},
{layer("dense_3", "net_h2", "net_h3")},
net_out AS (
  SELECT p.game_id, p.player_id, {head("mu_head")} AS mu_pts,
         CASE WHEN {lv} IS NULL THEN NULL WHEN {lv} < 0 THEN 0.0 WHEN {lv} > 6.44 THEN 6.44
              ELSE {lv} END AS log_var
  FROM net_h3 p
)"""


# Hart's normal tail (West 2005) for a column ``z``: P(Z > z).
HART_P = ["0.0352624965998911e0", "0.700383064443688e0", "6.37396220353165e0",
          "33.912866078383e0", "112.079291497871e0", "221.213596169931e0",
          "220.206867912376e0"]
HART_Q = ["0.0883883476483184e0", "1.75566716318264e0", "16.064177579207e0",
          "86.7807322029461e0", "296.564248779674e0", "637.333633378831e0",
          "793.826512519948e0", "440.413735824752e0"]


def _horner(coeffs: list[str], x: str) -> str:
    acc = coeffs[0]
    for c in coeffs[1:]:
        acc = f"({acc} * {x} + {c})"
    return acc


def upper_tail_sql(z: str) -> str:
    a = f"abs({z})"
    g = f"exp(-{a} * {a} / 2.0)"
    rational = f"{g} * {_horner(HART_P, a)} / {_horner(HART_Q, a)}"
    frac = (f"{g} / ({a} + 1.0 / ({a} + 2.0 / ({a} + 3.0 / ({a} + 4.0 / ({a} + 0.65))))) "
            f"/ 2.506628274631e0")
    lower = (f"(CASE WHEN {a} < 7.07106781186547e0 THEN {rational} "
             f"WHEN {a} <= 37.0 THEN {frac} ELSE 0.0 END)")
    return f"(CASE WHEN {z} IS NULL THEN NULL WHEN {z} > 0 THEN {lower} ELSE 1.0 - {lower} END)"


def _probabilities(mu: str, sigma: str) -> str:
    cols = []
    for k in (15, 20, 25, 30):
        cols.append(f"{upper_tail_sql(f'(({k - 0.5}e0 - {mu}) / {sigma})')} AS p{k}")
    return ", ".join(cols)


def scored_sql(rows_sql: str, version: str, clamp: bool = True) -> str:
    """Predictions of ``version`` for the rows of ``rows_sql`` (keyed by game and player)."""
    sigma = "sqrt(exp(o.log_var))"
    if clamp:
        sigma = f"CASE WHEN o.log_var IS NULL THEN NULL ELSE least(greatest({sigma}, 1.0), 25.0) END"
    return f"""
WITH rows_in AS ({rows_sql}){network_sql("rows_in", version)},
sig AS (
  SELECT r.*, o.mu_pts, o.log_var, {sigma} AS sigma_pts
  FROM rows_in r LEFT JOIN net_out o ON r.game_id = o.game_id AND r.player_id = o.player_id
),
prob AS (SELECT *, {_probabilities("mu_pts", "sigma_pts")} FROM sig)
SELECT *, 100.0 * p20 * 6.7 / sigma_pts AS conf20, 100.0 * p25 * 6.7 / sigma_pts AS conf25,
       100.0 * p30 * 6.7 / sigma_pts AS conf30, '{version}' AS model_version
FROM prob
"""


PREDICTION_COLUMNS = ("as_of_date, game_id, player_id, mu_pts, sigma_pts, p15, p20, p25, p30, "
                      "conf20, conf25, conf30, model_version")

PREDICT_DISTRIBUTION_SQL = (
    f"SELECT game_id, player_id, model_version, mu_pts, log_var, sigma_pts FROM "
    f"({scored_sql(TRAINING_ROWS_SQL, 'hetero_v1', clamp=False)})")

PREDICTION_RANGES_SQL = " UNION ALL ".join(
    f"SELECT model_version, min(mu_pts) AS min_mu, max(mu_pts) AS max_mu, "
    f"min(sigma_pts) AS min_sigma, max(sigma_pts) AS max_sigma "
    f"FROM ({scored_sql(TRAINING_ROWS_SQL, v, clamp=False)}) GROUP BY model_version"
    for v in ("hetero_v1", "hetero_v2"))

VALIDATION_ROWS_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
c AS (SELECT quantile_cont(CAST(next_game_date - DATE '1970-01-01' AS DOUBLE), 0.8) AS cut
      FROM t)
SELECT t.* FROM t, c WHERE CAST(next_game_date - DATE '1970-01-01' AS DOUBLE) > c.cut
"""

EVALUATE_BUNDLE_SQL = " UNION ALL ".join(
    f"SELECT model_version, count(*) AS n_rows, "
    f"avg(0.5 * (log_var + (next_points - mu_pts) * (next_points - mu_pts) "
    f"/ (exp(log_var) + 1e-6))) AS mean_nll, avg(abs(next_points - mu_pts)) AS mae, "
    f"median(sigma_pts) AS median_sigma, avg(sigma_pts) AS mean_sigma "
    f"FROM ({scored_sql(VALIDATION_ROWS_SQL, v, clamp=False)}) GROUP BY model_version"
    for v in ("hetero_v1", "hetero_v2"))

SNAPSHOT_PREDICTIONS_SQL = (f"SELECT {PREDICTION_COLUMNS} FROM "
                            f"({scored_sql(FEATURE_SNAPSHOT_SQL, 'hetero_v1')})")

RISK_LABELS_SQL = f"""
SELECT game_id, player_id, p20, sigma_pts,
       CASE WHEN p20 IS NULL OR sigma_pts IS NULL THEN NULL
            WHEN p20 < 0.5 THEN 'avoid' WHEN sigma_pts <= 6.7 THEN 'lock'
            ELSE 'warning' END AS risk_label
FROM ({SNAPSHOT_PREDICTIONS_SQL})
"""

DAILY_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY conf20 DESC NULLS LAST, game_id, player_id) AS INTEGER)
         AS leaderboard_rank, s.as_of_date, s.game_id, s.player_id, p.full_name AS player_name,
       s.mu_pts, s.sigma_pts, s.p15, s.p20, s.p25, s.p30, s.conf20, s.conf25, s.conf30,
       s.model_version
FROM ({SNAPSHOT_PREDICTIONS_SQL}) s LEFT JOIN player_feed p ON p.id = s.player_id
"""

EXPECTED.update({
    "predict_distribution": PREDICT_DISTRIBUTION_SQL,
    "prediction_ranges": PREDICTION_RANGES_SQL,
    "evaluate_bundle": EVALUATE_BUNDLE_SQL,
    "risk_labels": RISK_LABELS_SQL,
})

# Results that also carry a write time (``created_ts``), which no statement can
# state; the tests compare every other column.
EXPECTED_BESIDES_WRITE_TIME = {
}

EXPORT_LINES_SQL = f"""
SELECT leaderboard_rank AS line_no, as_of_date, game_id, player_id, player_name, mu_pts,
       sigma_pts, p15, p20, p25, p30, conf20, conf25, conf30, model_version
FROM ({DAILY_LEADERBOARD_SQL})
"""

_STANDIN_ROWS = _with("""
SELECT DATE '2026-02-01' AS as_of_date, game_id, player_id, rolling_pts_10 AS mu_pts,
       least(greatest(pts_std_10, 1.0), 25.0) AS sigma_pts
FROM win WHERE pts_std_10 IS NOT NULL
""")

VOLATILITY_LEADERBOARD_SQL = f"""
WITH s AS (SELECT *, {_probabilities("mu_pts", "sigma_pts")} FROM ({_STANDIN_ROWS})),
c AS (SELECT *, 100.0 * p20 * 6.7 / sigma_pts AS conf20, 100.0 * p25 * 6.7 / sigma_pts AS conf25,
             100.0 * p30 * 6.7 / sigma_pts AS conf30 FROM s)
SELECT CAST(row_number() OVER (ORDER BY conf20 DESC NULLS LAST, game_id, player_id) AS INTEGER)
         AS leaderboard_rank, c.as_of_date, c.game_id, c.player_id, p.full_name AS player_name,
       c.mu_pts, c.sigma_pts, c.p15, c.p20, c.p25, c.p30, c.conf20, c.conf25, c.conf30,
       'rolling_standin' AS model_version
FROM c LEFT JOIN player_feed p ON p.id = c.player_id
"""

EXPECTED.update({
})

THRESHOLD_CALIBRATION_SQL = " UNION ALL ".join(
    f"SELECT model_version, {k} AS threshold, "
    f"CAST(least(floor(p{k} * 10), 9) AS INTEGER) AS bin, count(*) AS n_rows, "
    f"avg(p{k}) AS mean_predicted, avg(CASE WHEN next_points >= {k} THEN 1.0 ELSE 0.0 END) "
    f"AS observed_rate FROM ({scored_sql(VALIDATION_ROWS_SQL, v)}) GROUP BY ALL"
    for v in ("hetero_v1", "hetero_v2") for k in (15, 20, 25, 30))

EXPECTED["threshold_calibration"] = THRESHOLD_CALIBRATION_SQL

INGEST_COUNTS_SQL = _with("""
, sb_day AS (
  SELECT CAST(s.fetched_at AS DATE) AS fetch_date,
         count(DISTINCT CASE WHEN s.game_date IS NOT NULL AND s.fetched_at = g.fetched_at
                             THEN s.GAME_ID END) AS games_new,
         count(*) FILTER (WHERE s.game_date IS NULL) AS games_rejected,
         count(*) AS n
  FROM sb s LEFT JOIN games g ON g.game_id = s.GAME_ID
  GROUP BY ALL
), bx_day AS (
  SELECT CAST(b.fetched_at AS DATE) AS fetch_date,
         count(DISTINCT CASE WHEN b.fetched_at = l.fetched_at
                             THEN (b.gameId, b.personId) END) AS lines_new,
         count(*) FILTER (WHERE b.gameId NOT IN (SELECT game_id FROM games)
                          OR b.personId NOT IN (SELECT id FROM player_feed)) AS lines_rejected,
         count(*) AS n
  FROM boxscore_feed b LEFT JOIN lines l ON l.game_id = b.gameId AND l.player_id = b.personId
  GROUP BY ALL
)
SELECT coalesce(s.fetch_date, b.fetch_date) AS fetch_date,
       CAST(coalesce(s.games_new, 0) AS BIGINT) AS games_new,
       CAST(coalesce(s.n - s.games_new - s.games_rejected, 0) AS BIGINT) AS games_existing,
       CAST(coalesce(s.games_rejected, 0) AS BIGINT) AS games_rejected,
       CAST(coalesce(b.lines_new, 0) AS BIGINT) AS lines_new,
       CAST(coalesce(b.n - b.lines_new - b.lines_rejected, 0) AS BIGINT) AS lines_existing,
       CAST(coalesce(b.lines_rejected, 0) AS BIGINT) AS lines_rejected
FROM sb_day s FULL OUTER JOIN bx_day b ON s.fetch_date = b.fetch_date
""".lstrip())

EXPECTED["ingest_counts"] = INGEST_COUNTS_SQL

STANDARDIZED_INPUTS_SQL = f"""
WITH r AS ({TRAINING_ROWS_SQL})
SELECT r.game_id, r.player_id, 'hetero_v2' AS model_version,
       list(({FEATURE_CASE} - s.mean) / s.scale ORDER BY s.position) AS z
FROM r JOIN scaler_params s ON s.model_version = 'hetero_v2'
GROUP BY r.game_id, r.player_id
"""

CASCADE_TABLE_SIZES_SQL = f"""
SELECT 'teams' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM team_feed
UNION ALL SELECT 'players', CAST(count(*) AS BIGINT) FROM player_feed
UNION ALL SELECT 'games', CAST(count(*) AS BIGINT) FROM ({STORED_GAMES_SQL})
UNION ALL SELECT 'player_game_stats', CAST(0 AS BIGINT)
UNION ALL SELECT 'player_features_daily', CAST(0 AS BIGINT)
UNION ALL SELECT 'predictions_daily', CAST(0 AS BIGINT)
"""

EXPECTED.update({
    "standardize_features": STANDARDIZED_INPUTS_SQL,
})

OPPONENT_DEFENSE_SQL = _with("""
, sides AS (
  SELECT game_id, game_date, home_team_id AS team_id, away_team_id AS other_id FROM games
  UNION ALL SELECT game_id, game_date, away_team_id, home_team_id FROM games
), allowed AS (
  SELECT s.team_id, s.game_id, s.game_date, sum(l.points) AS points
  FROM sides s JOIN lines l ON l.game_id = s.game_id AND l.team_id = s.other_id
  WHERE s.team_id <> s.other_id AND s.game_date <= DATE '2026-02-01'
  GROUP BY ALL HAVING sum(l.points) IS NOT NULL
), earlier AS (
  SELECT w.game_id, w.opponent_team_id, a.points,
         row_number() OVER (PARTITION BY w.game_id, w.opponent_team_id
                            ORDER BY a.game_date DESC, a.game_id DESC) AS back
  FROM (SELECT DISTINCT game_id, game_date, opponent_team_id FROM win) w
  JOIN allowed a ON a.team_id = w.opponent_team_id
    AND (a.game_date < w.game_date OR (a.game_date = w.game_date AND a.game_id < w.game_id))
), form AS (
  SELECT game_id, opponent_team_id, avg(points) AS mean, count(*) AS n
  FROM earlier WHERE back <= 10 GROUP BY ALL
)
SELECT w.game_id, w.player_id, w.opponent_team_id, f.mean AS opp_allowed_10,
       CAST(coalesce(f.n, 0) AS INTEGER) AS opp_games_10
FROM win w LEFT JOIN form f
  ON f.game_id = w.game_id AND f.opponent_team_id = w.opponent_team_id
""")

VOLATILITY_PROFILE_SQL = _with(f"""
SELECT w.player_id, any_value(p.full_name) AS player_name, count(w.points) AS n_games,
       stddev_samp(w.points) AS points_std, count(s.sigma_pts) AS n_predictions,
       avg(s.sigma_pts) AS avg_sigma, avg(s.sigma_pts) - stddev_samp(w.points) AS sigma_gap
FROM win w JOIN player_feed p ON p.id = w.player_id
LEFT JOIN ({SNAPSHOT_PREDICTIONS_SQL}) s ON s.game_id = w.game_id AND s.player_id = w.player_id
GROUP BY w.player_id
""")

# The game follows the player's whole history, so it is put behind it as one more line.
UPCOMING_ROWS_SQL = _with(f"""
, hist AS (SELECT * FROM ctx WHERE game_date < DATE '2026-02-01'),
announced AS (
  SELECT GAME_ID AS game_id, HOME_TEAM_ID AS home_team_id, VISITOR_TEAM_ID AS away_team_id,
         CASE WHEN regexp_matches(GAME_DATE_EST, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(substr(GAME_DATE_EST, 1, 10), '%Y-%m-%d') AS DATE)
         END AS game_date
  FROM schedule_feed WHERE fetched_at < TIMESTAMPTZ '2026-02-02 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY GAME_ID ORDER BY fetched_at DESC) = 1
), upcoming AS (
  SELECT * FROM announced
  WHERE game_date >= DATE '2026-02-01' AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
    AND game_id NOT IN (SELECT game_id FROM games WHERE game_date < DATE '2026-02-01')
), team_next AS (
  SELECT * FROM (SELECT home_team_id AS team_id, * FROM upcoming
                 UNION ALL SELECT away_team_id, * FROM upcoming)
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) = 1
), own_team AS (
  SELECT player_id, team_id FROM hist
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) = 1
), next_line AS (
  SELECT t.game_id, o.player_id, o.team_id, t.game_date, t.home_team_id, t.away_team_id,
         CASE WHEN o.team_id = t.home_team_id THEN 1 ELSE 0 END AS home_flag,
         CASE WHEN o.team_id = t.home_team_id THEN t.away_team_id ELSE t.home_team_id END
           AS opponent_team_id,
         CAST(NULL AS DOUBLE) AS minutes, CAST(NULL AS INTEGER) AS points, TRUE AS ahead
  FROM own_team o JOIN team_next t ON t.team_id = o.team_id
), seen AS (
  SELECT *,
    CAST(game_date - lag(game_date) OVER w AS INTEGER) AS rest_days,
    CAST(lag(points) OVER w AS DOUBLE) AS last_game_pts, lag(minutes) OVER w AS last_game_min,
    avg(points) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_pts_5,
    avg(points) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_pts_10,
    stddev_samp(points) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS pts_std_10,
    avg(minutes) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_min_5,
    avg(minutes) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_min_10,
    stddev_samp(minutes) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS min_std_10
  FROM (SELECT *, FALSE AS ahead FROM hist UNION ALL SELECT * FROM next_line)
  WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id)
)
SELECT DATE '2026-02-01' AS as_of_date, game_date, {SNAPSHOT_COLUMNS} FROM seen
WHERE ahead AND {GATE}
""", visible_before="2026-02-02")

UPCOMING_FORECASTS_SQL = f"""
SELECT as_of_date, game_id, player_id, game_date, opponent_team_id, mu_pts, sigma_pts, p15, p20,
       p25, p30, conf20, conf25, conf30, model_version
FROM ({scored_sql(UPCOMING_ROWS_SQL, 'hetero_v1')})
"""

# Corrected tables hold the latest fetch of each key where the loads keep the first.
CORRECTED_SNAPSHOT_SQL = FEATURE_SNAPSHOT_SQL.replace(
    "ORDER BY fetched_at) AS rn", "ORDER BY fetched_at DESC) AS rn")

EXPECTED.update({
    "opponent_defense_features": OPPONENT_DEFENSE_SQL,
    "player_volatility_profile": VOLATILITY_PROFILE_SQL,
    "forecast_upcoming_games": UPCOMING_FORECASTS_SQL,
})
