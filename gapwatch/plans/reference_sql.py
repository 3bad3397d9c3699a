"""Reference SQL of the audit jobs, for checking them against a second engine.

Each constant is one query in DuckDB's dialect over views named after the
tables (tvshow, seasons, episodeview, catalog_episodes, catalog_changes),
written independently of the Spark plans: correlated subqueries and set
logic where the jobs use joins and explodes.  Audit parameters are those of
:mod:`gapwatch.jobs`: as of 2027-01-01, language 'en'.
"""

# A text is a number when, after trimming spaces and tabs, it is an optional
# sign and ASCII digits; air dates are real yyyy-MM-dd dates.
NUM = r"'^[ \t]*([+-]?[0-9]+)[ \t]*$'"


def _int(expr: str, typ: str = "INTEGER") -> str:
    return f"TRY_CAST(regexp_extract({expr}, {NUM}, 1) AS {typ})"


def _date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({expr} AS DATE) END")


AS_OF = "DATE '2027-01-01'"

HELD = """
held AS (
  SELECT t.c00 AS title, t.c12 AS series_id, e.c12 AS season, e.c13 AS episode,
         t.idShow AS id_show, e.idSeason AS id_season
  FROM episodeview e JOIN seasons s ON e.idSeason = s.idSeason JOIN tvshow t ON t.idShow = s.idShow)"""

PARSED = f"""
parsed AS (
  SELECT title, series_id, season, episode,
         {_int('series_id', 'BIGINT')} AS series_no, {_int('season')} AS season_no, {_int('episode')} AS episode_no
  FROM held)"""

CAT = f"""
cat AS (
  SELECT *, {_date('first_aired')} AS air_date FROM catalog_episodes)"""

AIRED = f"""
aired AS (
  SELECT series_id, season, count(*) AS catalog_rows,
         count(*) FILTER (WHERE air_date < {AS_OF}) AS aired_episodes
  FROM cat WHERE language = 'en' AND season IS NOT NULL GROUP BY series_id, season)"""


def _status(checked: str) -> str:
    return f"""
grp AS (
  SELECT title, season, count(*) AS local_episodes, min(series_id) AS series_id FROM held GROUP BY title, season),
g AS (
  SELECT grp.*, {_int('season')} AS season_no, {_int('series_id', 'BIGINT')} AS series_no,
         coalesce({checked}, false) AS checked
  FROM grp),
bad AS (
  SELECT series_id, season, count(*) AS bad_numbers FROM parsed
  WHERE series_id IS NOT NULL AND season IS NOT NULL AND episode_no IS NULL GROUP BY series_id, season),
st AS (
  SELECT g.*, a.catalog_rows, a.aired_episodes, coalesce(g.local_episodes < a.aired_episodes, false) AS incomplete
  FROM g LEFT JOIN aired a ON g.checked AND a.series_id = g.series_no AND a.season = g.season_no),
status AS (
  SELECT st.*, coalesce(b.bad_numbers, 0) AS bad_numbers,
         CASE WHEN season_no IS NULL THEN 'season'
              WHEN checked AND series_no IS NULL THEN 'series_id'
              WHEN checked AND catalog_rows IS NULL THEN 'catalog'
              WHEN incomplete AND coalesce(b.bad_numbers, 0) > 0 THEN 'episode' END AS reason
  FROM st LEFT JOIN bad b ON st.incomplete AND b.series_id = st.series_id AND b.season = st.season),
found AS (
  SELECT DISTINCT series_id, season, episode_no FROM parsed
  WHERE series_id IS NOT NULL AND season IS NOT NULL AND episode_no IS NOT NULL),
aud AS (SELECT * FROM status WHERE incomplete AND reason IS NULL),
found_lists AS (SELECT series_id, season, list(episode_no) AS nums FROM found GROUP BY series_id, season),
result AS (
  SELECT a.title, a.season, a.local_episodes, a.aired_episodes,
         CAST(list_sort(list_filter(range(1, a.aired_episodes + 1),
              lambda x: NOT list_contains(coalesce(fl.nums, []), x))) AS INTEGER[]) AS missing
  FROM aud a LEFT JOIN found_lists fl ON fl.series_id = a.series_id AND fl.season = a.season)"""


BASE = "WITH" + ",".join([HELD, PARSED, CAT, AIRED, _status("season_no <> 0")])
SPECIALS_BASE = "WITH" + ",".join([HELD, PARSED, CAT, AIRED, _status("season_no = 0")])

COMPLETENESS_AUDIT_SQL = BASE + "\nSELECT * FROM result"

SPECIALS_AUDIT_SQL = SPECIALS_BASE + "\nSELECT * FROM result"

SEASON_STATUS_SQL = BASE + """
SELECT title, season, series_id, season_no, local_episodes, aired_episodes, incomplete
FROM status WHERE checked AND catalog_rows IS NOT NULL"""

AUDIT_REJECTS_SQL = BASE + "\nSELECT title, season, reason FROM status WHERE reason IS NOT NULL"

AUDIT_TOTALS_SQL = BASE + """
SELECT count(*) AS groups, count(*) FILTER (WHERE checked) AS checked,
       count(*) FILTER (WHERE incomplete AND reason IS NULL) AS incomplete,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM status"""

JOIN_CATALOG_SQL = BASE + """
SELECT title, season, series_no, season_no, local_episodes, aired_episodes
FROM status WHERE checked AND series_no IS NOT NULL"""

FILTER_INCOMPLETE_SQL = BASE + """
SELECT title, season, series_id, season_no, local_episodes, aired_episodes
FROM status WHERE checked AND catalog_rows IS NOT NULL AND incomplete"""

JOIN_FOUND_SQL = BASE + """
SELECT s.title, s.season, s.series_id, s.local_episodes, s.aired_episodes,
       CAST(coalesce((SELECT list(p.episode_no ORDER BY p.episode_no) FROM parsed p
                      WHERE p.series_id = s.series_id AND p.season = s.season AND p.episode_no IS NOT NULL), [])
            AS INTEGER[]) AS found,
       s.bad_numbers
FROM status s WHERE s.checked AND s.catalog_rows IS NOT NULL AND s.incomplete"""

EXPECTED_EPISODES_SQL = BASE + """
SELECT title, season, CAST(range(1, aired_episodes + 1) AS INTEGER[]) AS expected
FROM status WHERE checked AND catalog_rows IS NOT NULL"""

MISSING_EPISODES_SQL = BASE + "\nSELECT title, season, missing FROM result"

MISSING_EPISODES_EXPLODED_SQL = BASE + """
SELECT title, season, unnest(missing) AS episode_no FROM result"""

FORMAT_MISSING_SQL = BASE + """
SELECT title, season, '[' || array_to_string(missing, ', ') || ']' AS missing_text FROM result"""

FORMAT_SEASON_LABEL_SQL = BASE + """
SELECT title, season, season || ' (' || local_episodes || '/' || aired_episodes || ')' AS label FROM result"""

SHOW_COMPLETENESS_SUMMARY_SQL = BASE + """,
ss AS (SELECT * FROM status WHERE checked AND catalog_rows IS NOT NULL)
SELECT ss.title, count(*) AS seasons_checked, count(r.season) AS seasons_incomplete,
       sum(ss.local_episodes) AS held, sum(ss.aired_episodes) AS aired,
       coalesce(sum(len(r.missing)), 0) AS missing
FROM ss LEFT JOIN result r ON r.title IS NOT DISTINCT FROM ss.title AND r.season = ss.season
GROUP BY ss.title"""

EXACT_GAP_AUDIT_SQL = BASE + """,
ss AS (SELECT * FROM status WHERE checked AND catalog_rows IS NOT NULL),
own AS (
  SELECT title, season, list(DISTINCT episode_no) AS nums FROM parsed WHERE episode_no IS NOT NULL
  GROUP BY title, season),
gaps AS (
  SELECT ss.title, ss.season, ss.aired_episodes,
         len(list_filter(coalesce(o.nums, []), lambda x: x BETWEEN 1 AND ss.aired_episodes)) AS distinct_held,
         CAST(list_sort(list_filter(range(1, ss.aired_episodes + 1),
              lambda x: NOT list_contains(coalesce(o.nums, []), x))) AS INTEGER[]) AS missing
  FROM ss LEFT JOIN own o ON o.title IS NOT DISTINCT FROM ss.title AND o.season = ss.season)
SELECT * FROM gaps WHERE len(missing) > 0"""

OUT_OF_RANGE_HOLDINGS_SQL = BASE + """,
ss AS (SELECT * FROM status WHERE checked AND catalog_rows IS NOT NULL)
SELECT p.title, p.season, p.episode_no, count(*) AS copies, ss.aired_episodes
FROM parsed p JOIN ss ON p.title IS NOT DISTINCT FROM ss.title AND p.season = ss.season
WHERE p.episode_no IS NOT NULL AND (p.episode_no < 1 OR p.episode_no > ss.aired_episodes)
GROUP BY p.title, p.season, p.episode_no, ss.aired_episodes"""

UPCOMING_EPISODES_SQL = BASE + """,
ss AS (SELECT * FROM status WHERE checked AND catalog_rows IS NOT NULL),
up AS (
  SELECT series_id, season, count(*) AS upcoming, min(air_date) AS next_air_date FROM cat
  WHERE language = 'en' AND air_date >= DATE '2027-01-01' GROUP BY series_id, season)
SELECT ss.title, ss.season, up.upcoming, up.next_air_date
FROM ss JOIN up ON up.series_id = ss.series_no AND up.season = ss.season_no"""

MISSING_SEASONS_SQL = BASE + """
SELECT a.series_id, a.season, a.aired_episodes,
       coalesce((SELECT list(DISTINCT p.title ORDER BY p.title) FROM parsed p
                 WHERE p.series_no = a.series_id AND p.title IS NOT NULL), []) AS titles
FROM aired a
WHERE a.season > 0 AND a.aired_episodes > 0
  AND EXISTS (SELECT 1 FROM parsed p WHERE p.series_no = a.series_id)
  AND NOT EXISTS (SELECT 1 FROM parsed p WHERE p.series_no = a.series_id AND p.season_no = a.season)"""

# -- library side --------------------------------------------------------------

HELD_EPISODES_SQL = "WITH" + HELD + "\nSELECT * FROM held"

PROJECT_LIBRARY_SQL = "SELECT idShow AS id_show, c00 AS title, c12 AS series_id FROM tvshow"

PARSE_NUMBERS_SQL = "WITH" + ",".join([HELD, PARSED]) + "\nSELECT * FROM parsed"

LOCAL_COUNTS_SQL = "WITH" + HELD + """
SELECT title, season, count(*) AS local_episodes FROM held GROUP BY title, season"""

SERIES_FOR_GROUP_SQL = "WITH" + HELD + """
SELECT title, season, min(series_id) AS series_id, count(DISTINCT series_id) AS series_count
FROM held GROUP BY title, season"""

DROP_SPECIALS_SQL = "WITH" + HELD + f"""
SELECT title, season, count(*) AS local_episodes FROM held
WHERE {_int('season')} IS DISTINCT FROM 0 GROUP BY title, season"""

FOUND_EPISODES_SQL = "WITH" + ",".join([HELD, PARSED]) + """
SELECT series_id, season,
       CAST(coalesce(list(episode_no ORDER BY episode_no) FILTER (WHERE episode_no IS NOT NULL), []) AS INTEGER[])
         AS episodes,
       count(*) FILTER (WHERE episode_no IS NULL) AS bad_numbers
FROM parsed WHERE series_id IS NOT NULL AND season IS NOT NULL GROUP BY series_id, season"""

SEASON_EPISODES_SQL = "WITH" + HELD + """
SELECT title, episode FROM held WHERE series_id = '79999' AND season = '1'"""

ORPHAN_EPISODES_SQL = """
SELECT e.idEpisode AS id_episode, e.idSeason AS id_season,
       CASE WHEN s.idSeason IS NULL THEN 'no_season' ELSE 'no_show' END AS reason
FROM episodeview e LEFT JOIN seasons s ON e.idSeason = s.idSeason LEFT JOIN tvshow t ON t.idShow = s.idShow
WHERE t.idShow IS NULL"""

EMPTY_LIBRARY_SEASONS_SQL = """
SELECT s.idSeason AS id_season, s.idShow AS id_show, t.c00 AS title, s.season
FROM seasons s JOIN tvshow t ON t.idShow = s.idShow
WHERE s.season > 0 AND NOT EXISTS (SELECT 1 FROM episodeview e WHERE e.idSeason = s.idSeason)"""

DUPLICATE_HOLDINGS_SQL = "WITH" + ",".join([HELD, PARSED]) + """
SELECT title, season, episode_no, count(*) AS copies FROM parsed WHERE episode_no IS NOT NULL
GROUP BY title, season, episode_no HAVING count(*) >= 2"""

UNPARSABLE_LIBRARY_VALUES_SQL = "WITH" + ",".join([HELD, PARSED]) + """,
cells AS (
  SELECT 'season' AS column_name, season AS raw_value FROM parsed WHERE season_no IS NULL
  UNION ALL SELECT 'episode', episode FROM parsed WHERE episode_no IS NULL
  UNION ALL SELECT 'series_id', series_id FROM parsed WHERE series_no IS NULL)
SELECT column_name, raw_value, count(*) AS occurrences FROM cells GROUP BY column_name, raw_value"""

SEASON_TEXT_VARIANTS_SQL = "WITH" + ",".join([HELD, PARSED]) + """
SELECT title, season_no, list(DISTINCT season ORDER BY season) AS season_texts, count(*) AS held_rows
FROM parsed WHERE season_no IS NOT NULL GROUP BY title, season_no HAVING count(DISTINCT season) >= 2"""

SEASON_MISMATCH_SQL = "WITH" + ",".join([HELD]) + f"""
SELECT h.id_season, any_value(h.title) AS title, any_value(s.season) AS library_season,
       count(*) FILTER (WHERE {_int('h.season')} IS NULL OR {_int('h.season')} IS DISTINCT FROM s.season)
         AS mismatched_rows,
       count(*) AS held_rows
FROM held h JOIN seasons s ON s.idSeason = h.id_season
GROUP BY h.id_season
HAVING count(*) FILTER (WHERE {_int('h.season')} IS NULL OR {_int('h.season')} IS DISTINCT FROM s.season) > 0"""

TITLE_COLLISIONS_SQL = """
SELECT c00 AS title, list(DISTINCT c12 ORDER BY c12) FILTER (WHERE c12 IS NOT NULL) AS series_ids,
       count(*) AS shows
FROM tvshow WHERE c00 IS NOT NULL GROUP BY c00 HAVING count(DISTINCT c12) >= 2"""

SHARED_SERIES_TITLES_SQL = """
SELECT c12 AS series_id, list(DISTINCT c00 ORDER BY c00) AS titles
FROM tvshow WHERE c12 IS NOT NULL AND c00 IS NOT NULL GROUP BY c12 HAVING count(DISTINCT c00) >= 2"""

UNMATCHED_SERIES_SQL = f"""
SELECT idShow AS id_show, c00 AS title, c12 AS series_id,
       CASE WHEN {_int('c12', 'BIGINT')} IS NULL THEN 'unparsable' ELSE 'unknown' END AS reason
FROM tvshow t
WHERE {_int('c12', 'BIGINT')} IS NULL
   OR NOT EXISTS (SELECT 1 FROM catalog_episodes c
                  WHERE c.language = 'en' AND c.series_id = {_int('t.c12', 'BIGINT')})"""

# -- acting on the findings ----------------------------------------------------

# One catalog series row for each series: copies are equal.
SERIES = """
series AS (
  SELECT DISTINCT ON (series_id) * FROM catalog_series WHERE language = 'en' ORDER BY series_id, last_updated DESC)"""

EPISODES_TO_ACQUIRE_SQL = "WITH" + ",".join([HELD, PARSED, CAT, SERIES]) + f"""
SELECT c.series_id, c.season, c.episode_number, s.series_name, c.episode_id, c.episode_name, c.air_date AS first_aired
FROM cat c LEFT JOIN series s ON s.series_id = c.series_id
WHERE c.language = 'en' AND c.season <> 0 AND c.episode_number IS NOT NULL AND c.air_date < {AS_OF}
  AND c.series_id IN (SELECT series_no FROM parsed WHERE series_no IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM parsed p WHERE p.series_no = c.series_id AND p.season_no = c.season AND p.episode_no = c.episode_number)
QUALIFY row_number() OVER (PARTITION BY c.series_id, c.season, c.episode_number ORDER BY c.air_date, c.episode_id) = 1"""

LIBRARY_REPAIR_SQL = f"""
WITH r AS (
  SELECT e.idEpisode AS id_episode, t.c00 AS title, t.c12 AS series_id, {_int('e.c12')} AS own_season, {_int('e.c13')} AS own_episode,
         coalesce({_int('e.c12')}, s.season) AS season_no,
         coalesce({_int('e.c13')}, TRY_CAST(regexp_extract(e.strFileName,
           '(?i)(?:^|[^a-z0-9])s[0-9]+e([0-9]+)(?:[^a-z0-9]|$)', 1) AS INTEGER)) AS episode_no
  FROM episodeview e JOIN seasons s ON e.idSeason = s.idSeason JOIN tvshow t ON t.idShow = s.idShow)
SELECT id_episode, title, series_id, season_no, episode_no,
       CASE WHEN own_season IS NOT NULL AND own_episode IS NOT NULL THEN 'kept'
            WHEN season_no IS NULL OR episode_no IS NULL THEN 'quarantined' ELSE 'repaired' END AS state
FROM r"""


def _words(name: str) -> str:
    plain = f"regexp_replace({name}, '\\[[^\\]]*\\]', ' ', 'g')"
    return f"list_distinct(list_transform(regexp_extract_all({plain}, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)))"


SUGGEST_SERIES_IDS_SQL = "WITH" + ",".join([HELD, PARSED, SERIES]) + f""",
numbers AS (
  SELECT DISTINCT h.id_show, {_int('season')} AS season, {_int('episode')} AS episode_number FROM held h),
shows AS (
  SELECT idShow AS id_show, c00 AS title, {_words('c00')} AS a FROM tvshow t
  WHERE NOT EXISTS (SELECT 1 FROM catalog_episodes c WHERE c.language = 'en' AND c.series_id = {_int('t.c12', 'BIGINT')})),
named AS (
  SELECT series_id, series_name, {_words('series_name')} AS b FROM series
  WHERE series_id IN (SELECT series_id FROM catalog_episodes WHERE language = 'en')),
pairs AS (
  SELECT *, len(list_intersect(a, b)) AS both_have, len(a) + len(b) - len(list_intersect(a, b)) AS either_has
  FROM shows, named WHERE len(a) > 0 AND len(b) > 0),
matched AS (
  SELECT id_show, p.series_id, title, series_name, both_have / either_has AS similarity,
         (SELECT count(*) FROM numbers n WHERE n.id_show = p.id_show AND EXISTS (
            SELECT 1 FROM catalog_episodes c WHERE c.language = 'en' AND c.series_id = p.series_id
              AND c.season = n.season AND c.episode_number = n.episode_number)) AS matched_episodes
  FROM pairs p WHERE 3 * both_have >= 2 * either_has)
SELECT *, row_number() OVER (PARTITION BY id_show ORDER BY similarity DESC, matched_episodes DESC, series_id) AS rank FROM matched"""

CATALOG_SERIES_STATUS_SQL = BASE + "," + SERIES + f"""
SELECT title, season, series_no, local_episodes, aired_episodes, incomplete, s.status, s.network, {_date('s.first_aired')} AS first_aired
FROM status st LEFT JOIN series s ON s.series_id = st.series_no WHERE checked AND catalog_rows IS NOT NULL"""

HELD_BY_PLAY_STATE_SQL = BASE + """,
played AS (
  SELECT t.c00 AS title, e.c12 AS season, count(*) FILTER (WHERE playCount > 0) AS watched, count(*) AS n, max(lastPlayed) AS last_played
  FROM episodeview e JOIN seasons s ON e.idSeason = s.idSeason JOIN tvshow t ON t.idShow = s.idShow GROUP BY ALL)
SELECT st.title, st.season, aired_episodes, watched, n - watched AS unwatched,
       CASE WHEN aired_episodes > 0 THEN watched / aired_episodes END AS watched_ratio,
       CASE WHEN aired_episodes > 0 THEN (n - watched) / aired_episodes END AS unwatched_ratio, last_played
FROM status st JOIN played p ON p.title IS NOT DISTINCT FROM st.title AND p.season = st.season
WHERE checked AND catalog_rows IS NOT NULL"""

NEXT_TO_WATCH_SQL = "WITH" + ",".join([CAT, SERIES]) + f""",
numbered AS (
  SELECT {_int('t.c12', 'BIGINT')} AS series_no, {_int('e.c12')} AS season_no, {_int('e.c13')} AS episode_no, e.lastPlayed
  FROM episodeview e JOIN seasons s ON e.idSeason = s.idSeason JOIN tvshow t ON t.idShow = s.idShow),
own AS (SELECT * FROM numbered WHERE series_no IS NOT NULL AND season_no <> 0 AND episode_no IS NOT NULL),
latest AS (
  SELECT DISTINCT ON (series_no) * FROM own WHERE lastPlayed IS NOT NULL
  ORDER BY series_no, lastPlayed DESC, season_no DESC, episode_no DESC)
SELECT c.series_id, s.series_name, l.season_no AS last_season, l.episode_no AS last_episode, c.season AS next_season,
       c.episode_number AS next_episode, c.episode_name, c.air_date AS first_aired,
       (c.series_id, c.season, c.episode_number) IN (SELECT (series_no, season_no, episode_no) FROM own) AS held
FROM latest l JOIN cat c ON c.series_id = l.series_no LEFT JOIN series s ON s.series_id = c.series_id
WHERE c.language = 'en' AND c.season <> 0 AND c.air_date < {AS_OF}
  AND (c.season > l.season_no OR c.season = l.season_no AND c.episode_number > l.episode_no) AND c.episode_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.series_id ORDER BY c.season, c.episode_number, c.air_date, c.episode_id) = 1"""

LIBRARY_BACKLOG_SQL = "WITH" + CAT + f""",
files AS (
  SELECT {_int('t.c12', 'BIGINT')} AS series_id, {_int('e.c12')} AS season, {_int('e.c13')} AS episode_number, e.idEpisode,
         CAST(e.dateAdded AS DATE) AS added
  FROM episodeview e JOIN seasons s ON e.idSeason = s.idSeason JOIN tvshow t ON t.idShow = s.idShow),
episodes AS (
  SELECT series_id, season, episode_number, min(air_date) AS aired_on FROM cat
  WHERE language = 'en' AND season <> 0 AND episode_number IS NOT NULL AND air_date < {AS_OF}
    AND series_id IN (SELECT series_id FROM files WHERE series_id IS NOT NULL)
  GROUP BY ALL),
days AS (
  SELECT series_id, season, episode_number, aired_on,
         min(CASE WHEN idEpisode IS NOT NULL THEN greatest(coalesce(added, aired_on), aired_on) END) AS arrived_on
  FROM episodes LEFT JOIN files USING (series_id, season, episode_number) GROUP BY ALL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(aired_on)), {AS_OF} - INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM days)
SELECT month, count(*) FILTER (WHERE date_trunc('month', aired_on) = month) AS aired,
       count(*) FILTER (WHERE date_trunc('month', arrived_on) = month AND arrived_on < {AS_OF}) AS arrived,
       count(*) FILTER (WHERE aired_on < month + INTERVAL 1 MONTH
         AND coalesce(arrived_on >= least(month + INTERVAL 1 MONTH, {AS_OF}), true)) AS lacking
FROM months, days GROUP BY month"""

RENUMBER_EPISODES_SQL = f"""
WITH own AS (
  SELECT series_id, season, episode_number, absolute_number, lower(trim(episode_name)) AS name
  FROM catalog_episodes WHERE language = 'en' AND season IS NOT NULL AND episode_number IS NOT NULL),
rows AS (
  SELECT e.idEpisode AS id_episode, {_int('t.c12', 'BIGINT')} AS series_no, {_int('e.c12')} AS season_no, {_int('e.c13')} AS episode_no,
         lower(trim(e.c00)) AS name
  FROM episodeview e JOIN seasons s ON e.idSeason = s.idSeason JOIN tvshow t ON t.idShow = s.idShow),
by_name AS (
  SELECT series_id, name, any_value(season) AS season, any_value(episode_number) AS number FROM own WHERE name <> ''
  GROUP BY ALL HAVING count(DISTINCT (season, episode_number)) = 1),
by_absolute AS (
  SELECT series_id, absolute_number, any_value(season) AS season, any_value(episode_number) AS number FROM own WHERE absolute_number IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT (season, episode_number)) = 1)
SELECT id_episode, series_no, season_no, episode_no,
       CASE WHEN n.season IS NOT NULL THEN n.season ELSE a.season END AS new_season,
       CASE WHEN n.season IS NOT NULL THEN n.number ELSE a.number END AS new_episode,
       CASE WHEN n.season IS NOT NULL THEN 'name' WHEN a.season IS NOT NULL THEN 'absolute' END AS basis
FROM rows r LEFT JOIN by_name n ON n.series_id = series_no AND n.name = r.name
  LEFT JOIN by_absolute a ON a.series_id = series_no AND a.absolute_number = episode_no
WHERE season_no IS NOT NULL AND episode_no IS NOT NULL AND series_no IN (SELECT series_id FROM own)
  AND NOT EXISTS (SELECT 1 FROM own o WHERE o.series_id = series_no AND o.season = season_no AND o.episode_number = episode_no)"""

HELD_SERIES_CHANGES_SQL = "WITH" + ",".join([HELD, PARSED]) + f""",
winner AS (
  SELECT DISTINCT ON (episode_id) * FROM catalog_changes
  ORDER BY episode_id, changed_at DESC, received_at DESC, op DESC, series_id DESC, language DESC, season DESC NULLS LAST,
           episode_number DESC NULLS LAST, first_aired DESC NULLS LAST, episode_name DESC NULLS LAST),
merged AS (
  SELECT episode_id, series_id, language, season, episode_number, episode_name, first_aired FROM catalog_episodes c
  WHERE NOT EXISTS (SELECT 1 FROM winner w WHERE w.episode_id = c.episode_id AND w.changed_at >= c.last_updated)
  UNION ALL
  SELECT episode_id, series_id, language, season, episode_number, episode_name, first_aired FROM winner w
  WHERE op <> 'delete' AND NOT EXISTS (SELECT 1 FROM catalog_episodes c WHERE w.episode_id = c.episode_id AND w.changed_at < c.last_updated)),
b AS (
  SELECT *, {_date('first_aired')} AS aired FROM catalog_episodes WHERE language = 'en' AND series_id IN (SELECT series_no FROM parsed)),
a AS (
  SELECT *, {_date('first_aired')} AS aired FROM merged WHERE language = 'en' AND series_id IN (SELECT series_no FROM parsed))
SELECT episode_id, coalesce(a.series_id, b.series_id) AS series_id,
       CASE WHEN a.series_id IS NULL THEN 'removed' WHEN b.series_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN a.series_id IS NULL THEN b.episode_name ELSE a.episode_name END AS episode_name,
       b.season AS season_before, a.season AS season_after, b.episode_number AS episode_before, a.episode_number AS episode_after,
       b.aired AS aired_before, a.aired AS aired_after
FROM b FULL JOIN a USING (episode_id)
WHERE a.series_id IS DISTINCT FROM b.series_id OR a.season IS DISTINCT FROM b.season
   OR a.episode_number IS DISTINCT FROM b.episode_number OR a.aired IS DISTINCT FROM b.aired"""

# -- catalog side --------------------------------------------------------------

CATALOG_SNAPSHOT_LOAD_SQL = f"""
SELECT episode_id, series_id, season, episode_number, {_date('first_aired')} AS first_aired_date
FROM catalog_episodes WHERE language = 'en'"""

HAS_AIRED_SQL = "WITH" + CAT + f"""
SELECT episode_id, coalesce(air_date < {AS_OF}, false) AS aired FROM cat"""

AIRED_COUNTS_SQL = "WITH" + ",".join([CAT, AIRED]) + "\nSELECT * FROM aired"

CATALOG_DATE_QUALITY_SQL = "WITH" + CAT + """
SELECT series_id, language, count(*) AS episodes,
       count(*) FILTER (WHERE air_date IS NOT NULL) AS dated,
       count(*) FILTER (WHERE first_aired IS NULL OR first_aired = '') AS empty,
       count(*) FILTER (WHERE air_date IS NULL AND first_aired <> '') AS invalid
FROM cat GROUP BY series_id, language"""

CATALOG_GRAIN_CHECK_SQL = """
SELECT series_id, language, season, episode_number, count(*) AS copies,
       list(episode_id ORDER BY episode_id) AS episode_ids
FROM catalog_episodes WHERE season IS NOT NULL AND episode_number IS NOT NULL
GROUP BY series_id, language, season, episode_number HAVING count(*) >= 2"""

CATALOG_SEASON_SUMMARY_SQL = "WITH" + CAT + f"""
SELECT series_id, language, season, count(*) AS episodes,
       count(*) FILTER (WHERE air_date < {AS_OF}) AS aired,
       min(air_date) AS first_air, max(air_date) AS last_air, max(episode_number) AS max_episode_number
FROM cat WHERE season IS NOT NULL GROUP BY series_id, language, season"""

CATALOG_LANGUAGE_COVERAGE_SQL = """
WITH per AS (SELECT series_id, language, count(*) AS n FROM catalog_episodes GROUP BY series_id, language)
SELECT series_id, list(language ORDER BY language) AS languages,
       coalesce(sum(n) FILTER (WHERE language = 'en'), 0) AS en_rows, max(n) AS max_rows
FROM per GROUP BY series_id"""

CATALOG_CHANGES_DEDUP_SQL = """
SELECT episode_id, series_id, language, season, episode_number, episode_name, first_aired, op,
       changed_at, received_at, count(*) AS deliveries
FROM catalog_changes
GROUP BY ALL"""
