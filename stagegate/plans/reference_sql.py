"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a standalone DuckDB query over the landed and model tables
registered as views under their own names.  They are written independently
of the Spark code, straight from the rules, and the test suite compares each
job with its statement.  Shared pieces of the scan chain are composed from
the CTE fragments below, so every query text is complete on its own.

Timestamps are produced as TIMESTAMPTZ instants.
"""

from __future__ import annotations

# ---------------------------------------------------------------- helpers

# Surrounding white space removed from display names (Unicode White_Space
# plus the ASCII information separators).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _key(expr: str) -> str:
    return f"coalesce(lower(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')), '')"


def name_key_sql(expr: str) -> str:
    """DuckDB expression of the name key of ``expr``."""
    return _key(expr)


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _type(expr: str) -> str:
    return f"coalesce(replace({expr}, 'Synapse', ''), '')"


def _time(doc: str, path: str) -> str:
    """A JSON time field: numbers are epoch ms (> 1e10) or s; strings ISO 8601."""
    kind = f"json_type({doc}, '{path}')"
    num = f"json_extract({doc}, '{path}')::DECIMAL(38,9)"
    txt = f"json_extract_string({doc}, '{path}')"
    iso = (r"'^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$'")
    zoned = (f"CASE WHEN regexp_matches({txt}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN {txt} || 'T00:00:00+00:00' "
             f"WHEN regexp_matches({txt}, '(Z|[+-]\\d{{2}}:?\\d{{2}})$') THEN {txt} ELSE {txt} || '+00:00' END")
    return (f"(CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN "
            f"to_timestamp(0) + to_microseconds(CAST(CASE WHEN {num} > 10000000000 THEN {num} * 1000 "
            f"ELSE {num} * 1000000 END AS BIGINT)) "
            f"WHEN {kind} = 'VARCHAR' AND regexp_matches({txt}, {iso}) THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END)")


# ------------------------------------------------------- scan-chain CTEs

LATEST = """
latest AS (
  SELECT scan_id, pipeline_id, as_of, triplet_name, repo_name, dev_workspace_id, test_workspace_id,
         prod_workspace_id
  FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_id ORDER BY as_of DESC, scan_id DESC) AS rn
        FROM scan_runs WHERE complete AND as_of IS NOT NULL) WHERE rn = 1
)"""

GIT_STATUS = f"""
status_docs_ok AS (SELECT DISTINCT * FROM status_docs WHERE body IS NOT NULL AND json_valid(body)),
status_lists AS (
  SELECT l.pipeline_id, l.scan_id, s.workspace_id, l.as_of, s.body,
         json_extract(s.body, '$.changes[*]') AS lst
  FROM latest l JOIN status_docs_ok s ON s.scan_id = l.scan_id
),
status_rows AS (
  SELECT pipeline_id, scan_id, workspace_id, as_of, body, lst[pos + 1] AS c, pos
  FROM status_lists, unnest(range(len(lst))) AS u(pos)
),
git_status AS (
  SELECT pipeline_id, scan_id, workspace_id,
         json_extract_string(c, '$.itemMetadata.itemIdentifier.objectId') AS item_id,
         json_extract_string(c, '$.itemMetadata.displayName') AS item_display_name,
         {_type("json_extract_string(c, '$.itemMetadata.itemType')")} AS item_type,
         {_key("json_extract_string(c, '$.itemMetadata.displayName')")} AS name_key,
         CASE WHEN coalesce(json_extract_string(c, '$.conflictType'), '') NOT IN ('', 'None') THEN 'Conflict'
              WHEN coalesce(json_extract_string(c, '$.workspaceChange'), '') <> ''
                   AND coalesce(json_extract_string(c, '$.remoteChange'), '') = '' THEN 'Uncommitted'
              WHEN coalesce(json_extract_string(c, '$.workspaceChange'), '') = ''
                   AND coalesce(json_extract_string(c, '$.remoteChange'), '') <> '' THEN 'NotInWorkspace'
              WHEN coalesce(json_extract_string(c, '$.workspaceChange'), '') <> ''
                   AND coalesce(json_extract_string(c, '$.remoteChange'), '') <> '' THEN 'Conflict'
              ELSE 'Committed' END AS git_sync_state,
         json_extract_string(body, '$.workspaceHead') AS workspace_version,
         json_extract_string(body, '$.remoteCommitHash') AS remote_version,
         as_of AS scan_timestamp
  FROM status_rows
)"""

DOWNSTREAM = f"""
item_docs_ok AS (SELECT DISTINCT * FROM item_page_docs WHERE body IS NOT NULL AND json_valid(body)),
item_lists AS (
  SELECT l.pipeline_id, l.scan_id, d.workspace_id, d.page, l.as_of,
         CASE WHEN d.workspace_id = l.test_workspace_id THEN 'Test'
              WHEN d.workspace_id = l.prod_workspace_id THEN 'Prod' END AS stage,
         json_extract(d.body, '$.value[*]') AS lst
  FROM latest l JOIN item_docs_ok d ON d.scan_id = l.scan_id
  WHERE d.workspace_id = l.test_workspace_id OR d.workspace_id = l.prod_workspace_id
),
downstream AS (
  SELECT pipeline_id, scan_id, workspace_id, stage,
         json_extract_string(lst[pos + 1], '$.id') AS item_id,
         json_extract_string(lst[pos + 1], '$.displayName') AS item_display_name,
         json_extract_string(lst[pos + 1], '$.type') AS item_type,
         {_key("json_extract_string(lst[pos + 1], '$.displayName')")} AS name_key,
         as_of AS scan_timestamp,
         CASE stage WHEN 'Test' THEN 0 ELSE 1 END AS stage_rank, page, pos
  FROM item_lists, unnest(range(len(lst))) AS u(pos)
)"""

STAGES = """
stage_docs_ok AS (SELECT DISTINCT * FROM stage_docs WHERE body IS NOT NULL AND json_valid(body)),
stage_lists AS (
  SELECT l.pipeline_id, l.scan_id, d.landed_at, json_extract(d.body, '$.stages[*]') AS lst
  FROM latest l JOIN stage_docs_ok d ON d.scan_id = l.scan_id
),
stage_rows AS (
  SELECT pipeline_id, scan_id, landed_at, pos,
         json_extract_string(lst[pos + 1], '$.id') AS stage_id,
         coalesce(nullif(json_extract_string(lst[pos + 1], '$.displayName'), ''),
                  CASE pos WHEN 0 THEN 'Dev' WHEN 1 THEN 'Test' WHEN 2 THEN 'Prod' ELSE 'Stage' || pos END)
           AS stage_name
  FROM stage_lists, unnest(range(len(lst))) AS u(pos)
),
stages AS (
  SELECT pipeline_id, scan_id, stage_id, stage_name, position FROM (
    SELECT pipeline_id, scan_id, stage_id, stage_name, CAST(pos AS INTEGER) AS position,
           row_number() OVER (PARTITION BY pipeline_id, scan_id, stage_id ORDER BY pos DESC, landed_at DESC) rn
    FROM stage_rows) WHERE rn = 1
)"""

USERS = """
role_docs_ok AS (SELECT DISTINCT * FROM role_docs WHERE body IS NOT NULL AND json_valid(body)),
role_lists AS (
  SELECT l.pipeline_id, l.scan_id, d.landed_at,
         CASE WHEN d.workspace_id = l.dev_workspace_id THEN 0 WHEN d.workspace_id = l.test_workspace_id THEN 1
              ELSE 2 END AS ws_rank,
         json_extract(d.body, '$.value[*]') AS lst
  FROM latest l JOIN role_docs_ok d ON d.scan_id = l.scan_id
  WHERE d.workspace_id IN (l.dev_workspace_id, l.test_workspace_id, l.prod_workspace_id)
),
role_rows AS (
  SELECT pipeline_id, scan_id, ws_rank, pos, landed_at,
         json_extract_string(lst[pos + 1], '$.principal.id') AS user_id,
         coalesce(nullif(json_extract_string(lst[pos + 1], '$.principal.userPrincipalName'), ''),
                  nullif(json_extract_string(lst[pos + 1], '$.principal.displayName'), ''),
                  json_extract_string(lst[pos + 1], '$.principal.id')) AS user_name
  FROM role_lists, unnest(range(len(lst))) AS u(pos)
),
users AS (
  SELECT pipeline_id, scan_id, user_id, user_name FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, scan_id, user_id ORDER BY ws_rank, pos, landed_at) rn
    FROM role_rows WHERE user_id IS NOT NULL AND user_id <> '') WHERE rn = 1
)"""

OPERATIONS = f"""
op_docs_ok AS (SELECT DISTINCT * FROM operation_docs WHERE body IS NOT NULL AND json_valid(body)),
op_lists AS (
  SELECT l.pipeline_id, l.scan_id, l.as_of, d.page, json_extract(d.body, '$.value[*]') AS lst
  FROM latest l JOIN op_docs_ok d ON d.scan_id = l.scan_id
),
op_raw AS (
  SELECT pipeline_id, scan_id, as_of, page, pos, lst[pos + 1] AS o FROM op_lists, unnest(range(len(lst))) AS u(pos)
),
operations AS (
  SELECT o.pipeline_id, o.scan_id, o.as_of,
         json_extract_string(o.o, '$.id') AS operation_id,
         json_extract_string(o.o, '$.status') AS operation_status,
         coalesce(ss.stage_name, 'Unknown') AS source_stage,
         coalesce(ts.stage_name, 'Unknown') AS target_stage,
         json_extract_string(o.o, '$.performedBy.id') AS actor_id,
         CASE WHEN coalesce(json_extract_string(o.o, '$.performedBy.id'), '') = '' THEN NULL
              ELSE coalesce(u.user_name, json_extract_string(o.o, '$.performedBy.id')) END AS triggered_by,
         {_time("o.o", "$.executionStartTime")} AS created_at,
         {_time("o.o", "$.executionEndTime")} AS completed_at
  FROM op_raw o
  LEFT JOIN stages ss ON ss.scan_id = o.scan_id AND ss.stage_id = json_extract_string(o.o, '$.sourceStageId')
  LEFT JOIN stages ts ON ts.scan_id = o.scan_id AND ts.stage_id = json_extract_string(o.o, '$.targetStageId')
  LEFT JOIN users u ON u.scan_id = o.scan_id AND u.user_id = json_extract_string(o.o, '$.performedBy.id')
)"""

DEPLOYMENTS = f"""
detail_docs_ok AS (SELECT DISTINCT * FROM operation_detail_docs WHERE body IS NOT NULL AND json_valid(body)),
recent_ops AS (
  SELECT * FROM operations WHERE created_at IS NULL OR created_at >= as_of - INTERVAL 30 DAY
),
detail_steps AS (
  SELECT scan_id, operation_id, pos, lst[pos + 1] AS st
  FROM (SELECT d.*, json_extract(d.body, '$.executionPlan.steps[*]') AS lst
        FROM detail_docs_ok d WHERE d.scan_id IN (SELECT scan_id FROM latest)),
       unnest(range(len(lst))) AS u(pos)
),
deployments AS (
  SELECT r.pipeline_id, r.scan_id, r.operation_id, r.operation_status, r.source_stage, r.target_stage,
         r.triggered_by, r.created_at, r.completed_at,
         json_extract_string(s.st, '$.sourceAndTarget.sourceItemId') AS item_id,
         json_extract_string(s.st, '$.sourceAndTarget.sourceItemDisplayName') AS item_display_name,
         CASE WHEN s.pos IS NOT NULL THEN {_type("json_extract_string(s.st, '$.sourceAndTarget.itemType')")} END
           AS item_type,
         CASE WHEN s.pos IS NOT NULL
              THEN {_key("json_extract_string(s.st, '$.sourceAndTarget.sourceItemDisplayName')")} END AS name_key,
         json_extract_string(s.st, '$.status') AS item_deploy_status,
         json_extract_string(s.st, '$.preDeploymentDiffState') AS pre_deployment_state
  FROM recent_ops r LEFT JOIN detail_steps s ON s.scan_id = r.scan_id AND s.operation_id = r.operation_id
)"""

COMMITS = f"""
commit_docs_ok AS (SELECT DISTINCT * FROM commit_docs WHERE body IS NOT NULL AND json_valid(body)),
change_docs_ok AS (SELECT DISTINCT * FROM commit_change_docs WHERE body IS NOT NULL AND json_valid(body)),
commit_lists AS (
  SELECT l.pipeline_id, l.scan_id, d.page, json_extract(d.body, '$.value[*]') AS lst
  FROM latest l JOIN commit_docs_ok d ON d.scan_id = l.scan_id AND d.repo_name = l.repo_name
),
commit_rows AS (
  SELECT pipeline_id, scan_id, page, pos AS commit_position, lst[pos + 1] AS c
  FROM commit_lists, unnest(range(len(lst))) AS u(pos)
),
change_lists AS (
  SELECT r.*, json_extract(d.body, '$.changes[*]') AS ch
  FROM commit_rows r JOIN change_docs_ok d
    ON d.scan_id = r.scan_id AND d.commit_id = json_extract_string(r.c, '$.commitId')
),
commit_paths AS (
  SELECT pipeline_id, scan_id, page, commit_position, pos AS change_position,
         json_extract_string(c, '$.commitId') AS commit_id,
         json_extract_string(ch[pos + 1], '$.item.path') AS path,
         list_filter(string_split(json_extract_string(ch[pos + 1], '$.item.path'), '/'), lambda x: x <> '')
           AS segments,
         json_extract_string(c, '$.author.email') AS commit_by,
         {_time("c", "$.author.date")} AS commit_at,
         left(json_extract_string(c, '$.comment'), 200) AS commit_msg
  FROM change_lists, unnest(range(len(ch))) AS u(pos)
),
commit_items AS (
  SELECT pipeline_id, scan_id, commit_id, path,
         split_part(segments[1], '.', 1) AS repo_item_name,
         {_key("split_part(segments[1], '.', 1)")} AS name_key,
         commit_by, commit_at, commit_msg, page, commit_position, change_position
  FROM commit_paths WHERE len(segments) > 0
),
last_commits AS (
  SELECT pipeline_id, scan_id, name_key, repo_item_name, commit_id AS last_commit_id,
         commit_by AS last_commit_by, commit_at AS last_commit_at, commit_msg AS last_commit_msg FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, scan_id, name_key
                                 ORDER BY commit_at DESC NULLS LAST, page, commit_position, change_position) rn
    FROM commit_items) WHERE rn = 1
)"""

PROMOTIONS = """
promotions AS (
  SELECT * FROM deployments WHERE operation_status = 'Succeeded' AND name_key IS NOT NULL AND name_key <> ''
),
promotions_by_stage AS (
  SELECT g.pipeline_id, g.scan_id, g.name_key, g.target_stage, g.last_promoted_at,
    (SELECT triggered_by FROM promotions p WHERE p.scan_id = g.scan_id AND p.name_key = g.name_key
       AND p.target_stage = g.target_stage AND p.triggered_by IS NOT NULL
     ORDER BY p.completed_at DESC NULLS LAST, p.operation_id DESC LIMIT 1) AS promoted_by,
    (SELECT source_stage FROM promotions p WHERE p.scan_id = g.scan_id AND p.name_key = g.name_key
       AND p.target_stage = g.target_stage AND p.source_stage IS NOT NULL
     ORDER BY p.completed_at DESC NULLS LAST, p.operation_id DESC LIMIT 1) AS promoted_from_stage,
    (SELECT operation_id FROM promotions p WHERE p.scan_id = g.scan_id AND p.name_key = g.name_key
       AND p.target_stage = g.target_stage AND p.operation_id IS NOT NULL
     ORDER BY p.completed_at DESC NULLS LAST, p.operation_id DESC LIMIT 1) AS operation_id
  FROM (SELECT pipeline_id, scan_id, name_key, target_stage, max(completed_at) AS last_promoted_at
        FROM promotions GROUP BY ALL) g
),
last_promotion AS (
  SELECT g.pipeline_id, g.scan_id, g.name_key, g.last_promoted_at,
    (SELECT target_stage FROM promotions p WHERE p.scan_id = g.scan_id AND p.name_key = g.name_key
       AND p.target_stage IS NOT NULL ORDER BY p.completed_at DESC NULLS LAST, p.operation_id DESC LIMIT 1)
      AS promoted_to_stage,
    (SELECT source_stage FROM promotions p WHERE p.scan_id = g.scan_id AND p.name_key = g.name_key
       AND p.source_stage IS NOT NULL ORDER BY p.completed_at DESC NULLS LAST, p.operation_id DESC LIMIT 1)
      AS promoted_from_stage,
    (SELECT triggered_by FROM promotions p WHERE p.scan_id = g.scan_id AND p.name_key = g.name_key
       AND p.triggered_by IS NOT NULL ORDER BY p.completed_at DESC NULLS LAST, p.operation_id DESC LIMIT 1)
      AS promoted_by,
    (SELECT operation_id FROM promotions p WHERE p.scan_id = g.scan_id AND p.name_key = g.name_key
       AND p.operation_id IS NOT NULL ORDER BY p.completed_at DESC NULLS LAST, p.operation_id DESC LIMIT 1)
      AS operation_id
  FROM (SELECT pipeline_id, scan_id, name_key, max(completed_at) AS last_promoted_at
        FROM promotions GROUP BY ALL) g
),
unverified AS (
  SELECT d.* , CASE d.stage WHEN 'Prod' THEN 'CRITICAL' ELSE 'MEDIUM' END AS severity
  FROM downstream d
  WHERE NOT EXISTS (SELECT 1 FROM promotions p WHERE p.scan_id = d.scan_id AND p.name_key = d.name_key
                    AND p.target_stage = d.stage)
)"""

ASSESS = """
u_keys AS (
  SELECT scan_id, name_key, bool_or(stage = 'Test') AS v4t, bool_or(stage = 'Prod') AS v4p,
         arg_min(item_display_name, [stage_rank, page, pos]) AS u_name,
         arg_min(item_type, [stage_rank, page, pos]) AS u_type,
         any_value(pipeline_id) AS u_pipeline, any_value(scan_timestamp) AS u_ts
  FROM unverified GROUP BY ALL
),
dev_rows AS (
  SELECT g.pipeline_id, g.scan_id, g.item_id, g.item_display_name, g.item_type, g.name_key, g.git_sync_state,
         g.git_sync_state = 'Uncommitted' AS v1,
         coalesce(k.v4t, false) AS v4t, coalesce(k.v4p, false) AS v4p,
         p.last_promoted_at, p.promoted_to_stage, p.promoted_from_stage, p.promoted_by, p.operation_id,
         c.last_commit_at, c.last_commit_by, c.last_commit_msg, g.scan_timestamp
  FROM git_status g
  LEFT JOIN u_keys k ON k.scan_id = g.scan_id AND k.name_key = g.name_key
  LEFT JOIN last_promotion p ON p.scan_id = g.scan_id AND p.name_key = g.name_key
  LEFT JOIN last_commits c ON c.scan_id = g.scan_id AND c.name_key = g.name_key
),
only_unverified AS (
  SELECT k.u_pipeline AS pipeline_id, k.scan_id, NULL::VARCHAR AS item_id, k.u_name AS item_display_name,
         k.u_type AS item_type, k.name_key, 'Unknown' AS git_sync_state, false AS v1, k.v4t, k.v4p,
         NULL::TIMESTAMPTZ AS last_promoted_at, NULL::VARCHAR AS promoted_to_stage,
         NULL::VARCHAR AS promoted_from_stage, NULL::VARCHAR AS promoted_by,
         NULL::VARCHAR AS operation_id, NULL::TIMESTAMPTZ AS last_commit_at, NULL::VARCHAR AS last_commit_by,
         NULL::VARCHAR AS last_commit_msg, k.u_ts AS scan_timestamp
  FROM u_keys k
  WHERE NOT EXISTS (SELECT 1 FROM git_status g WHERE g.scan_id = k.scan_id AND g.name_key = k.name_key)
),
flagged AS (
  SELECT *, v1 AND last_promoted_at IS NOT NULL AS v2, false AS v3,
         git_sync_state = 'Committed' AND last_commit_at IS NOT NULL
           AND (last_promoted_at IS NULL OR last_promoted_at < last_commit_at) AS pending
  FROM (SELECT * FROM dev_rows UNION ALL SELECT * FROM only_unverified)
),
assessment AS (
  SELECT pipeline_id, scan_id, item_id, item_display_name, item_type, name_key, git_sync_state,
         v1 AS v1_uncommitted_in_dev, v2 AS v2_promoted_while_dirty, v3 AS v3_modified_after_commit,
         v4t AS v4_direct_edit_test, v4p AS v4_direct_edit_prod, coalesce(pending, false) AS pending_promotion,
         v1 OR v2 OR v3 OR v4t OR v4p AS is_violation,
         CASE WHEN v4p THEN 'CRITICAL'
              WHEN v1::INT + 2 * v2::INT + v3::INT + 2 * v4t::INT >= 4 THEN 'HIGH'
              WHEN v1::INT + 2 * v2::INT + v3::INT + 2 * v4t::INT >= 2 THEN 'MEDIUM'
              WHEN v1::INT + 2 * v2::INT + v3::INT + 2 * v4t::INT = 1 THEN 'LOW' ELSE 'NONE' END AS severity,
         last_promoted_at, promoted_to_stage, promoted_from_stage, promoted_by, operation_id, last_commit_at,
         last_commit_by, last_commit_msg, scan_timestamp
  FROM flagged
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_CHAIN = (LATEST, GIT_STATUS, DOWNSTREAM, STAGES, USERS, OPERATIONS, DEPLOYMENTS, COMMITS, PROMOTIONS, ASSESS)

# ---------------------------------------------------------- scan queries

LATEST_COMPLETE_SCANS_SQL = """
SELECT l.pipeline_id, l.scan_id, l.as_of, l.triplet_name, l.repo_name, l.dev_workspace_id,
       l.test_workspace_id, l.prod_workspace_id, c.scans
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_id ORDER BY as_of DESC, scan_id DESC) rn
                     FROM scan_runs WHERE complete AND as_of IS NOT NULL) WHERE rn = 1) l
JOIN (SELECT pipeline_id, count(*)::BIGINT AS scans FROM scan_runs WHERE complete GROUP BY ALL) c USING (pipeline_id)
"""

DEV_GIT_STATUS_SQL = _with(LATEST, GIT_STATUS) + """
SELECT pipeline_id, scan_id, workspace_id, item_id, item_display_name, item_type, name_key, git_sync_state,
       git_sync_state = 'Uncommitted' AS is_uncommitted, workspace_version, remote_version, scan_timestamp
FROM git_status"""

DOWNSTREAM_ITEMS_SQL = _with(LATEST, DOWNSTREAM) + """
SELECT pipeline_id, scan_id, workspace_id, stage, item_id, item_display_name, item_type, name_key, scan_timestamp
FROM downstream"""

STAGE_DIRECTORY_SQL = _with(LATEST, STAGES) + """
SELECT pipeline_id, stage_id, stage_name, position FROM stages"""

USER_DIRECTORY_SQL = _with(LATEST, USERS) + """
SELECT pipeline_id, user_id, user_name FROM users"""

OPERATION_TIMES_SQL = f"""
WITH docs AS (SELECT *, json_extract(body, '$.value[*]') AS lst FROM operation_docs
              WHERE body IS NOT NULL AND json_valid(body)),
rows AS (SELECT scan_id, pipeline_id, page, landed_at, pos, lst[pos + 1] AS o
         FROM docs, unnest(range(len(lst))) AS u(pos))
SELECT scan_id, pipeline_id, operation_id, created_at, completed_at FROM (
  SELECT scan_id, pipeline_id, json_extract_string(o, '$.id') AS operation_id,
         {_time("o", "$.executionStartTime")} AS created_at, {_time("o", "$.executionEndTime")} AS completed_at,
         row_number() OVER (PARTITION BY scan_id, json_extract_string(o, '$.id')
                            ORDER BY page DESC, pos DESC, landed_at DESC) AS rn
  FROM rows) WHERE rn = 1"""

DEPLOYMENT_STEPS_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS) + """
SELECT pipeline_id, scan_id, operation_id, operation_status, source_stage, target_stage, triggered_by, created_at,
       completed_at, item_id, item_display_name, item_type, name_key, item_deploy_status, pre_deployment_state
FROM deployments"""

COMMIT_ITEMS_SQL = _with(LATEST, COMMITS) + """
SELECT pipeline_id, commit_id, path, repo_item_name, name_key, commit_by, commit_at, commit_msg FROM commit_items"""

LAST_COMMITS_SQL = _with(LATEST, COMMITS) + """
SELECT pipeline_id, name_key, repo_item_name, last_commit_id, last_commit_by, last_commit_at, last_commit_msg
FROM last_commits"""

LAST_PROMOTION_BY_STAGE_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, DOWNSTREAM, PROMOTIONS) + """
SELECT pipeline_id, name_key, target_stage, last_promoted_at, promoted_by, promoted_from_stage, operation_id
FROM promotions_by_stage"""

LAST_PROMOTION_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, DOWNSTREAM, PROMOTIONS) + """
SELECT pipeline_id, name_key, last_promoted_at, promoted_to_stage, promoted_from_stage, promoted_by, operation_id
FROM last_promotion"""

UNVERIFIED_ITEMS_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, DOWNSTREAM, PROMOTIONS) + """
SELECT pipeline_id, stage, item_id, item_display_name, item_type, name_key, severity FROM unverified"""

ASSESSMENT_SQL = _with(*_CHAIN) + """
SELECT pipeline_id, item_id, item_display_name, item_type, name_key, git_sync_state, v1_uncommitted_in_dev,
       v2_promoted_while_dirty, v3_modified_after_commit, v4_direct_edit_test, v4_direct_edit_prod,
       pending_promotion, is_violation, severity, last_promoted_at, promoted_to_stage, promoted_by, operation_id,
       last_commit_at, last_commit_by, last_commit_msg, scan_timestamp
FROM assessment"""

GIT_HEALTH_SUMMARY_SQL = _with(*_CHAIN) + """
SELECT l.pipeline_id,
       coalesce(g.n, 0)::BIGINT AS items_tracked, g.unc::BIGINT AS uncommitted, g.com::BIGINT AS committed,
       CASE WHEN g.n > 0 THEN round(100.0 * g.com / g.n, 1)::DOUBLE END AS sync_rate,
       coalesce(a.critical, 0)::BIGINT AS critical, coalesce(a.high, 0)::BIGINT AS high,
       coalesce(a.violations, 0)::BIGINT AS violations, coalesce(a.prod, 0)::BIGINT AS prod_direct_edits,
       coalesce(a.pending, 0)::BIGINT AS pending, g.last AS last_scan_at
FROM latest l
LEFT JOIN (SELECT scan_id, count(*) n, count_if(git_sync_state = 'Uncommitted') unc,
                  count_if(git_sync_state <> 'Uncommitted') com, max(scan_timestamp) last
           FROM git_status GROUP BY ALL) g ON g.scan_id = l.scan_id
LEFT JOIN (SELECT scan_id, count_if(is_violation AND severity = 'CRITICAL') critical,
                  count_if(is_violation AND severity = 'HIGH') high, count_if(is_violation) violations,
                  count_if(v4_direct_edit_prod) prod, count_if(pending_promotion AND NOT is_violation) pending
           FROM assessment GROUP BY ALL) a ON a.scan_id = l.scan_id"""

ITEM_TYPE_BREAKDOWN_SQL = _with(*_CHAIN) + """
SELECT pipeline_id, item_type, count(*)::BIGINT AS total,
       count_if(severity = 'CRITICAL')::BIGINT AS critical, count_if(severity = 'HIGH')::BIGINT AS high,
       count_if(severity = 'MEDIUM')::BIGINT AS medium, count_if(severity = 'LOW')::BIGINT AS low,
       max(scan_timestamp) AS last_scan_at
FROM assessment WHERE is_violation GROUP BY ALL"""

VIOLATION_SUMMARY_SQL = _with(*_CHAIN) + """
SELECT pipeline_id, item_id, item_display_name, item_type, git_sync_state, severity,
       CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 5 END
         ::INTEGER AS severity_order,
       CASE WHEN v1_uncommitted_in_dev THEN 'Yes' ELSE 'No' END AS uncommitted_in_dev,
       CASE WHEN v2_promoted_while_dirty THEN 'Yes' ELSE 'No' END AS promoted_while_dirty,
       CASE WHEN v3_modified_after_commit THEN 'Yes' ELSE 'No' END AS modified_after_commit,
       CASE WHEN v4_direct_edit_test THEN 'Yes' ELSE 'No' END AS direct_edit_in_test,
       CASE WHEN v4_direct_edit_prod THEN 'Yes' ELSE 'No' END AS direct_edit_in_prod,
       NULL::DOUBLE AS drift_hours, 'Unknown' AS drift_window,
       last_commit_at, last_promoted_at, promoted_to_stage, promoted_by, scan_timestamp
FROM assessment WHERE is_violation"""

PENDING_PROMOTIONS_SQL = _with(*_CHAIN) + """
SELECT pipeline_id, item_display_name, item_type, last_commit_by, last_commit_at, last_commit_msg,
       last_promoted_at, promoted_to_stage,
       CASE WHEN last_promoted_at IS NULL THEN 'Never promoted'
            ELSE CAST(h AS VARCHAR) || ' hour(s) since commit' END AS waiting_since,
       h AS hours_since_commit, scan_timestamp
FROM (SELECT *, (floor(epoch_us(scan_timestamp) / 3600000000) - floor(epoch_us(last_commit_at) / 3600000000))
                  ::BIGINT AS h
      FROM assessment WHERE pending_promotion AND NOT is_violation)"""

DIRECT_EDITS_SQL = _with(*_CHAIN) + """
SELECT pipeline_id, item_display_name, item_type, 'Test' AS affected_stage, 'MEDIUM' AS severity,
       NULL::VARCHAR AS edited_by, NULL::TIMESTAMPTZ AS edited_at, NULL::TIMESTAMPTZ AS last_deployed,
       'Never deployed — item may have been created directly in Test' AS context, scan_timestamp
FROM assessment WHERE v4_direct_edit_test
UNION ALL
SELECT pipeline_id, item_display_name, item_type, 'Prod', 'CRITICAL', NULL, NULL, NULL,
       'Never deployed — item may have been created directly in Prod', scan_timestamp
FROM assessment WHERE v4_direct_edit_prod"""

VIOLATIONS_BY_PERSON_SQL = _with(*_CHAIN) + """
SELECT pipeline_id, 'Dev' AS branch, 'Unknown' AS person, count(*)::BIGINT AS total,
       count_if(v2_promoted_while_dirty)::BIGINT AS promoted_while_dirty,
       count_if(v1_uncommitted_in_dev)::BIGINT AS uncommitted, 0::BIGINT AS test_edits, 0::BIGINT AS prod_edits,
       count_if(severity = 'CRITICAL')::BIGINT AS critical, count_if(severity = 'HIGH')::BIGINT AS high,
       NULL::TIMESTAMPTZ AS most_recent, max(scan_timestamp) AS last_scan_at
FROM assessment WHERE is_violation AND (v1_uncommitted_in_dev OR v2_promoted_while_dirty OR v3_modified_after_commit)
GROUP BY pipeline_id
UNION ALL
SELECT pipeline_id, 'Test', 'Unknown', count(*), 0, 0, count(*), 0, 0, count(*), NULL, max(scan_timestamp)
FROM assessment WHERE v4_direct_edit_test GROUP BY pipeline_id
UNION ALL
SELECT pipeline_id, 'Prod', 'Unknown', count(*), 0, 0, 0, count(*), count(*), 0, NULL, max(scan_timestamp)
FROM assessment WHERE v4_direct_edit_prod GROUP BY pipeline_id"""

DEPLOYMENTS_WITH_STATUS_SQL = _with(*_CHAIN) + """
SELECT d.pipeline_id, d.operation_id, d.item_display_name, d.item_type, d.source_stage, d.target_stage,
       d.operation_status, d.item_deploy_status, d.triggered_by, d.completed_at,
       a.severity AS current_severity, a.git_sync_state AS current_sync_state,
       CASE WHEN a.v2_promoted_while_dirty THEN 'Yes' ELSE 'No' END AS promoted_while_dirty
FROM deployments d
LEFT JOIN assessment a ON a.scan_id = d.scan_id
  AND lower(trim(a.item_display_name, ' ')) = lower(trim(d.item_display_name, ' '))"""

FAILED_STEPS_IN_SUCCESSFUL_OPERATIONS_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS) + """
SELECT pipeline_id, operation_id, target_stage, item_display_name, name_key, completed_at
FROM deployments WHERE operation_status = 'Succeeded' AND item_deploy_status = 'Failed'
  AND name_key IS NOT NULL AND name_key <> ''"""

UNRESOLVED_STAGE_OPERATIONS_SQL = _with(LATEST, STAGES, USERS, OPERATIONS) + """
SELECT pipeline_id, source_stage, target_stage, count(DISTINCT operation_id)::BIGINT AS operations
FROM operations
WHERE source_stage NOT IN ('Dev', 'Test', 'Prod') OR target_stage NOT IN ('Dev', 'Test', 'Prod')
GROUP BY ALL"""

UNRESOLVED_ACTORS_SQL = _with(LATEST, STAGES, USERS, OPERATIONS) + """
SELECT pipeline_id, actor_id, count(DISTINCT operation_id)::BIGINT AS operations
FROM operations o
WHERE actor_id IS NOT NULL AND actor_id <> ''
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.scan_id = o.scan_id AND u.user_id = o.actor_id)
GROUP BY ALL"""

STAGE_NAME_ANOMALIES_SQL = _with(LATEST, STAGES) + """
SELECT * FROM (
  SELECT l.pipeline_id, coalesce(bool_or(s.stage_name = 'Test'), false) AS has_test,
         coalesce(bool_or(s.stage_name = 'Prod'), false) AS has_prod, count(s.scan_id)::BIGINT AS stages
  FROM latest l LEFT JOIN stages s ON s.scan_id = l.scan_id GROUP BY l.pipeline_id)
WHERE NOT has_test OR NOT has_prod"""

NAME_KEY_COLLISIONS_SQL = _with(LATEST, GIT_STATUS, DOWNSTREAM) + f"""
SELECT pipeline_id, name_key, count(DISTINCT t)::BIGINT AS item_types, count(*)::BIGINT AS item_rows
FROM (SELECT pipeline_id, name_key, {_type("item_type")} AS t FROM git_status
      UNION ALL SELECT pipeline_id, name_key, {_type("item_type")} FROM downstream)
WHERE name_key <> '' GROUP BY ALL HAVING count(DISTINCT t) >= 2"""

COMMIT_PATH_REJECTS_SQL = _with(LATEST, COMMITS) + f"""
SELECT pipeline_id, path, reason, count(*)::BIGINT AS paths, count(DISTINCT commit_id)::BIGINT AS commits
FROM (SELECT pipeline_id, path, commit_id,
             CASE WHEN segments IS NULL OR len(segments) = 0 THEN 'no_segment'
                  WHEN {_strip("split_part(segments[1], '.', 1)")} = '' THEN 'blank_key' END AS reason
      FROM commit_paths)
WHERE reason IS NOT NULL GROUP BY ALL"""

INGEST_STATS_SQL = _with(*_CHAIN) + """
SELECT l.pipeline_id,
  coalesce((SELECT count(*) FROM git_status x WHERE x.scan_id = l.scan_id), 0)::BIGINT AS dev_items,
  coalesce((SELECT count_if(git_sync_state = 'Uncommitted') FROM git_status x WHERE x.scan_id = l.scan_id), 0)
    ::BIGINT AS dev_uncommitted,
  coalesce((SELECT count_if(stage = 'Test') FROM downstream x WHERE x.scan_id = l.scan_id), 0)::BIGINT AS test_items,
  coalesce((SELECT count_if(stage = 'Prod') FROM downstream x WHERE x.scan_id = l.scan_id), 0)::BIGINT AS prod_items,
  coalesce((SELECT count(DISTINCT operation_id) FROM deployments x WHERE x.scan_id = l.scan_id), 0)
    ::BIGINT AS operations,
  coalesce((SELECT count(item_display_name) FROM deployments x WHERE x.scan_id = l.scan_id), 0)
    ::BIGINT AS named_rows,
  coalesce((SELECT count_if(item_display_name IS NULL) FROM deployments x WHERE x.scan_id = l.scan_id), 0)
    ::BIGINT AS unnamed_rows,
  coalesce((SELECT count(*) FROM last_commits x WHERE x.scan_id = l.scan_id), 0)::BIGINT AS commit_keys,
  coalesce((SELECT count(*) FROM unverified x WHERE x.scan_id = l.scan_id), 0)::BIGINT AS unverified,
  coalesce((SELECT count_if(stage = 'Prod') FROM unverified x WHERE x.scan_id = l.scan_id), 0)
    ::BIGINT AS unverified_critical
FROM latest l"""

SCAN_COMPLETENESS_SQL = """
SELECT r.scan_id, r.pipeline_id, r.complete,
  (SELECT count(*) FROM status_docs d WHERE d.scan_id = r.scan_id)::BIGINT AS status,
  (SELECT count(*) FROM item_page_docs d WHERE d.scan_id = r.scan_id)::BIGINT AS item_pages,
  (SELECT count(*) FROM role_docs d WHERE d.scan_id = r.scan_id)::BIGINT AS roles,
  (SELECT count(*) FROM stage_docs d WHERE d.scan_id = r.scan_id)::BIGINT AS stages,
  (SELECT count(*) FROM operation_docs d WHERE d.scan_id = r.scan_id)::BIGINT AS operation_pages,
  (SELECT count(*) FROM operation_detail_docs d WHERE d.scan_id = r.scan_id)::BIGINT AS details,
  (SELECT count(*) FROM commit_docs d WHERE d.scan_id = r.scan_id)::BIGINT AS commit_pages,
  (SELECT count(*) FROM commit_change_docs d WHERE d.scan_id = r.scan_id)::BIGINT AS commit_changes
FROM scan_runs r"""


def _landing(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, scan_id, count(*)::BIGINT AS documents,
       count_if(body IS NULL OR NOT json_valid(body))::BIGINT AS unreadable,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} x WHERE x.scan_id IS NOT DISTINCT FROM t.scan_id)))
         ::BIGINT AS repeats
FROM {table} t GROUP BY scan_id"""


LANDING_VALIDATION_SQL = "\nUNION ALL".join(_landing(t) for t in (
    "status_docs", "item_page_docs", "role_docs", "stage_docs", "operation_docs", "operation_detail_docs",
    "commit_docs", "commit_change_docs"))

# ------------------------------------------------------- dashboard queries

INVENTORY_FLAGS_SQL = """
SELECT i.*, CASE WHEN EXISTS (SELECT 1 FROM violations v WHERE v.object_name = i.object_name
                                AND v.triplet_name = i.triplet_name) THEN 'Yes' ELSE 'No' END AS has_violation
FROM inventory i"""

TOTAL_VIOLATIONS_SQL = "SELECT triplet_name, count(*)::BIGINT AS total_violations FROM violations GROUP BY ALL"

TOTAL_OBJECTS_SQL = "SELECT triplet_name, workspace, count(*)::BIGINT AS total_objects FROM inventory GROUP BY ALL"

OBJECTS_IN_DEV_SQL = """
SELECT triplet_name,
       sum(CASE WHEN exists_in_dev THEN 1 END)::BIGINT AS in_dev,
       sum(CASE WHEN exists_in_git THEN 1 END)::BIGINT AS git_backed,
       sum(CASE WHEN sync_state = 'Synced' AND exists_in_dev AND exists_in_test AND exists_in_prod THEN 1 END)
         ::BIGINT AS fully_synced
FROM inventory GROUP BY ALL"""

CRITICAL_ORPHANS_SQL = """
SELECT triplet_name,
       sum(CASE WHEN violation_type = 'ORPHANED_OBJECT' AND workspace IN ('Test', 'Prod') THEN 1 END)
         ::BIGINT AS critical_orphans
FROM violations GROUP BY ALL"""

COMPLIANCE_RATE_SQL = """
WITH o AS (SELECT triplet_name, count(*) AS objects FROM inventory WHERE triplet_name IS NOT NULL GROUP BY ALL),
v AS (SELECT n.triplet_name, count(*) AS violations
      FROM (SELECT DISTINCT triplet_name, object_name FROM inventory WHERE triplet_name IS NOT NULL) n
      JOIN violations x ON x.object_name = n.object_name GROUP BY ALL)
SELECT o.triplet_name, o.objects::BIGINT AS objects, coalesce(v.violations, 0)::BIGINT AS violations,
       (o.objects - coalesce(v.violations, 0))::DOUBLE / o.objects::DOUBLE * 100 AS compliance_rate
FROM o LEFT JOIN v USING (triplet_name)"""

WORKSPACE_COMPLIANCE_RATE_SQL = """
WITH o AS (SELECT workspace, count(*) AS objects FROM inventory WHERE workspace IS NOT NULL GROUP BY ALL),
v AS (SELECT x.workspace, count(*) AS violations FROM violations x
      WHERE EXISTS (SELECT 1 FROM inventory i WHERE i.workspace = x.workspace AND i.object_name = x.object_name)
      GROUP BY ALL)
SELECT o.workspace, o.objects::BIGINT AS objects, coalesce(v.violations, 0)::BIGINT AS violations,
       (o.objects - coalesce(v.violations, 0))::DOUBLE / o.objects::DOUBLE * 100 AS compliance_rate
FROM o LEFT JOIN v USING (workspace)"""

_TOP_TYPE = """
SELECT triplet_name, violation_type AS top_violation_type, records FROM (
  SELECT triplet_name, violation_type, count(*)::BIGINT AS records,
         row_number() OVER (PARTITION BY triplet_name ORDER BY count(*) DESC, violation_type) AS rn
  FROM violations WHERE violation_type IS NOT NULL GROUP BY triplet_name, violation_type) WHERE rn = 1"""

TOP_VIOLATION_TYPE_SQL = _TOP_TYPE

ENVIRONMENT_COVERAGE_SQL = """
SELECT triplet_name, dev, test, prod,
       CASE WHEN test > 0 AND dev > 0 THEN test::DOUBLE / dev::DOUBLE * 100 END AS test_coverage,
       CASE WHEN prod > 0 AND dev > 0 THEN prod::DOUBLE / dev::DOUBLE * 100 END AS prod_coverage
FROM (SELECT triplet_name, count_if(exists_in_dev)::BIGINT dev, count_if(exists_in_test)::BIGINT test,
             count_if(exists_in_prod)::BIGINT prod FROM inventory GROUP BY ALL)"""

DASHBOARD_REFRESH_SQL = """
WITH o AS (SELECT nullif(count(*), 0) AS n FROM inventory),
v AS (SELECT nullif(count(*), 0) AS n,
             sum(CASE WHEN violation_type = 'ORPHANED_OBJECT' AND workspace IN ('Test', 'Prod') THEN 1 END) AS orphans
      FROM violations),
t AS (SELECT violation_type FROM violations WHERE violation_type IS NOT NULL GROUP BY ALL
      ORDER BY count(*) DESC, violation_type LIMIT 1),
f AS (SELECT sum(CASE WHEN EXISTS (SELECT 1 FROM violations x WHERE x.object_name = i.object_name
                                   AND x.triplet_name = i.triplet_name) THEN 1 END) AS flagged FROM inventory i)
SELECT o.n::BIGINT AS total_objects, v.n::BIGINT AS total_violations, v.orphans::BIGINT AS critical_orphans,
       (o.n - coalesce(v.n, 0))::DOUBLE / o.n::DOUBLE * 100 AS compliance_rate,
       (SELECT violation_type FROM t) AS top_violation_type, f.flagged::BIGINT AS objects_with_violation
FROM o, v, f"""

VIOLATION_DISTRIBUTION_SQL = """
SELECT violation_type, count(*)::BIGINT AS records,
       count(*)::DOUBLE / (SELECT count(*) FROM violations)::DOUBLE * 100 AS share
FROM violations GROUP BY ALL"""

VIOLATION_HEATMAP_SQL = """
SELECT triplet_name, o AS orphaned_object, u AS uncommitted_promotion, s AS unsynced,
       CASE WHEN o IS NULL THEN 'none' WHEN o <= 3 THEN '1-3' ELSE '4+' END AS orphaned_object_band,
       CASE WHEN u IS NULL THEN 'none' WHEN u <= 3 THEN '1-3' ELSE '4+' END AS uncommitted_promotion_band,
       CASE WHEN s IS NULL THEN 'none' WHEN s <= 3 THEN '1-3' ELSE '4+' END AS unsynced_band
FROM (SELECT triplet_name,
             nullif(count_if(violation_type = 'ORPHANED_OBJECT'), 0)::BIGINT AS o,
             nullif(count_if(violation_type = 'UNCOMMITTED_PROMOTION'), 0)::BIGINT AS u,
             nullif(count_if(violation_type = 'UNSYNCED'), 0)::BIGINT AS s
      FROM violations WHERE triplet_name IS NOT NULL GROUP BY ALL)"""

OBJECT_DISTRIBUTION_SQL = """
SELECT CASE grouping(object_type, workspace) WHEN 0 THEN 'cell' WHEN 1 THEN 'type_total'
            WHEN 2 THEN 'workspace_total' ELSE 'grand_total' END AS level,
       object_type, workspace, count(*)::BIGINT AS objects
FROM inventory GROUP BY CUBE (object_type, workspace)"""

SLICER_VALUES_SQL = """
SELECT DISTINCT 'violation_type' AS slicer, violation_type AS value FROM violations WHERE violation_type IS NOT NULL
UNION SELECT DISTINCT 'object_type', object_type FROM violations WHERE object_type IS NOT NULL
UNION SELECT DISTINCT 'triplet_name', triplet_name FROM violations WHERE triplet_name IS NOT NULL
UNION SELECT DISTINCT 'workspace', workspace FROM violations WHERE workspace IS NOT NULL"""

VIOLATIONS_BY_TYPE_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, violation_type)::INTEGER AS rank, violation_type,
       count(*)::BIGINT AS records
FROM violations WHERE violation_type IS NOT NULL GROUP BY violation_type"""

TRIPLET_HEALTH_SQL = f"""
WITH r AS (SELECT triplet_name, count(*)::BIGINT AS records FROM violations WHERE triplet_name IS NOT NULL
           GROUP BY ALL),
t AS ({_TOP_TYPE})
SELECT row_number() OVER (ORDER BY r.records DESC, r.triplet_name)::INTEGER AS rank, r.triplet_name, r.records,
       t.top_violation_type,
       ((SELECT count(*) FROM inventory) - r.records)::DOUBLE / (SELECT count(*) FROM inventory)::DOUBLE * 100
         AS compliance_rate
FROM r LEFT JOIN t USING (triplet_name)"""

VIOLATIONS_DETAIL_SQL = """
SELECT d.*,
  CASE WHEN EXISTS (SELECT 1 FROM inventory i WHERE i.object_name = d.object_name AND i.triplet_name = d.triplet_name
                    AND i.exists_in_dev) THEN '✓' ELSE '✗' END AS in_dev,
  CASE WHEN EXISTS (SELECT 1 FROM inventory i WHERE i.object_name = d.object_name AND i.triplet_name = d.triplet_name
                    AND i.exists_in_git) THEN '✓' ELSE '✗' END AS in_git
FROM (SELECT DISTINCT triplet_name, workspace, object_name, object_type, violation_type, sync_state
      FROM violations) d
ORDER BY triplet_name"""

INVENTORY_DETAIL_SQL = """
SELECT d.*,
  coalesce((SELECT min(v.violation_type) FROM violations v WHERE v.object_name = d.object_name
            AND v.triplet_name = d.triplet_name), 'Clean') AS violation_flag
FROM (SELECT DISTINCT * FROM inventory) d
ORDER BY triplet_name"""

DRILL_THROUGH_SQL = """
SELECT i.* FROM inventory i
WHERE EXISTS (SELECT 1 FROM violations v WHERE v.violation_type = 'ORPHANED_OBJECT'
              AND v.object_name = i.object_name AND v.triplet_name = i.triplet_name)"""

FILTERED_KPIS_SQL = """
WITH i AS (SELECT * FROM inventory WHERE workspace IN ('Test', 'Prod') AND object_type IN ('Report', 'SemanticModel')),
v AS (SELECT * FROM violations x WHERE x.object_name IN (SELECT object_name FROM i)),
a AS (SELECT nullif(count(*), 0)::BIGINT AS objects FROM i),
b AS (SELECT nullif(count(*), 0)::BIGINT AS violations,
             sum(CASE WHEN violation_type = 'ORPHANED_OBJECT' AND workspace IN ('Test', 'Prod') THEN 1 END)::BIGINT
               AS critical_orphans FROM v)
SELECT a.objects, b.violations, b.critical_orphans,
       (a.objects - coalesce(b.violations, 0))::DOUBLE / a.objects::DOUBLE * 100 AS compliance_rate
FROM a, b"""

UNMATCHED_VIOLATIONS_SQL = """
SELECT v.*, EXISTS (SELECT 1 FROM inventory i WHERE i.object_name = v.object_name
                    AND i.triplet_name IS DISTINCT FROM v.triplet_name) AS name_elsewhere
FROM violations v
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.triplet_name = v.triplet_name AND i.object_name = v.object_name)"""

VIOLATION_PRESENCE_SQL = """
SELECT v.*,
  CASE WHEN EXISTS (SELECT 1 FROM inventory i WHERE i.object_name = v.object_name AND i.triplet_name = v.triplet_name
                    AND i.exists_in_dev) THEN '✓' ELSE '✗' END AS exists_in_dev_mark,
  CASE WHEN EXISTS (SELECT 1 FROM inventory i WHERE i.object_name = v.object_name AND i.triplet_name = v.triplet_name
                    AND i.exists_in_git) THEN '✓' ELSE '✗' END AS exists_in_git_mark
FROM violations v"""

VIOLATION_FLAG_SQL = """
SELECT o.triplet_name, o.object_name,
       coalesce((SELECT min(v.violation_type) FROM violations v WHERE v.triplet_name = o.triplet_name
                 AND v.object_name = o.object_name), 'Clean') AS violation_flag,
       (SELECT count(*) FROM violations v WHERE v.triplet_name = o.triplet_name
        AND v.object_name = o.object_name)::BIGINT AS violation_records
FROM (SELECT DISTINCT triplet_name, object_name FROM inventory) o"""


# ------------------------------------------- publishing, history, streaming

# The same chain over other scan sets: every complete scan, or each
# pipeline's two newest complete scans.
EVERY_COMPLETE = """
latest AS (
  SELECT scan_id, pipeline_id, as_of, triplet_name, repo_name, dev_workspace_id, test_workspace_id,
         prod_workspace_id
  FROM scan_runs WHERE complete AND as_of IS NOT NULL
)"""

NEWEST_TWO = """
ranked_scans AS (
  SELECT *, row_number() OVER (PARTITION BY pipeline_id ORDER BY as_of DESC, scan_id DESC) AS generation,
         count(*) OVER (PARTITION BY pipeline_id) AS n
  FROM scan_runs WHERE complete AND as_of IS NOT NULL
),
latest AS (
  SELECT scan_id, pipeline_id, as_of, triplet_name, repo_name, dev_workspace_id, test_workspace_id,
         prod_workspace_id, generation
  FROM ranked_scans WHERE generation <= 2 AND n >= 2
)"""


def _half_even_rate(part: str, whole: str) -> str:
    """100 * part / whole to one decimal, halves to even, in exact integer arithmetic."""
    q = f"(({part}) * 1000 // ({whole}))"
    r = f"(({part}) * 1000 % ({whole}))"
    return (f"(({q} + CASE WHEN 2 * {r} > ({whole}) OR (2 * {r} = ({whole}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
            f" / 10.0)::DOUBLE")


COMPLIANCE_SCAN_SQL = _with(*_CHAIN) + f"""
SELECT l.pipeline_id, l.scan_id, l.as_of AS scan_timestamp,
       coalesce(g.n, 0)::BIGINT AS items_tracked, coalesce(g.unc, 0)::BIGINT AS uncommitted,
       coalesce(a.violations, 0)::BIGINT AS violations, coalesce(a.critical, 0)::BIGINT AS critical,
       coalesce(a.high, 0)::BIGINT AS high, coalesce(a.v2, 0)::BIGINT AS promoted_while_dirty,
       coalesce(a.v4t, 0)::BIGINT AS test_direct_edits, coalesce(a.v4p, 0)::BIGINT AS prod_direct_edits,
       coalesce(a.pending, 0)::BIGINT AS pending,
       CASE WHEN coalesce(g.n, 0) = 0 THEN 0.0 ELSE {_half_even_rate("g.n - g.unc", "g.n")} END AS sync_rate,
       coalesce(a.v4p, 0) > 0 AS action_required
FROM latest l
LEFT JOIN (SELECT scan_id, count(*) n, count_if(git_sync_state = 'Uncommitted') unc FROM git_status GROUP BY ALL) g
  ON g.scan_id = l.scan_id
LEFT JOIN (SELECT scan_id, count_if(is_violation) violations, count_if(severity = 'CRITICAL') critical,
                  count_if(severity = 'HIGH') high, count_if(v2_promoted_while_dirty) v2,
                  count_if(v4_direct_edit_test) v4t, count_if(v4_direct_edit_prod) v4p,
                  count_if(pending_promotion) pending
           FROM assessment GROUP BY ALL) a ON a.scan_id = l.scan_id"""

SNAPSHOT_PUBLISH_SQL = _with(*_CHAIN) + """
SELECT 'git_status' AS table_name, (SELECT count(*) FROM git_status)::BIGINT AS rows_read_back
UNION ALL SELECT 'stage_items', (SELECT count(*) FROM downstream)::BIGINT
UNION ALL SELECT 'deployments', (SELECT count(*) FROM deployments)::BIGINT
UNION ALL SELECT 'assessment', (SELECT count(*) FROM assessment)::BIGINT"""

REPORTING_VIEWS_REFRESH_SQL = _with(*_CHAIN) + """
SELECT 'violation_summary' AS view_name, (SELECT count(*) FROM assessment WHERE is_violation)::BIGINT AS row_count
UNION ALL SELECT 'direct_edits', (SELECT count_if(v4_direct_edit_test) + count_if(v4_direct_edit_prod)
                                  FROM assessment)::BIGINT
UNION ALL SELECT 'pending_promotions', (SELECT count(*) FROM assessment
                                        WHERE pending_promotion AND NOT is_violation)::BIGINT
UNION ALL SELECT 'git_health_summary', (SELECT count(*) FROM latest)::BIGINT
UNION ALL SELECT 'violations_by_person', (
  SELECT count(DISTINCT pipeline_id) FILTER (WHERE is_violation AND (v1_uncommitted_in_dev OR v2_promoted_while_dirty
                                                                     OR v3_modified_after_commit))
       + count(DISTINCT pipeline_id) FILTER (WHERE v4_direct_edit_test)
       + count(DISTINCT pipeline_id) FILTER (WHERE v4_direct_edit_prod) FROM assessment)::BIGINT
UNION ALL SELECT 'deployments_with_status', (
  SELECT count(*) FROM deployments d LEFT JOIN assessment a ON a.scan_id = d.scan_id
    AND lower(trim(a.item_display_name, ' ')) = lower(trim(d.item_display_name, ' ')))::BIGINT
UNION ALL SELECT 'item_type_breakdown', (SELECT count(*) FROM (SELECT DISTINCT pipeline_id, item_type
                                                               FROM assessment WHERE is_violation))::BIGINT"""


def _overflow(table: str, source: str, columns: dict[str, int]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, {w}::INTEGER AS width, "
             f"count_if(length({c}) > {w})::BIGINT AS over, max(length({c}))::INTEGER AS max_length FROM {source}"
             for c, w in columns.items()]
    return "\nUNION ALL ".join(parts)


SNAPSHOT_CONFORMANCE_SQL = _with(*_CHAIN) + "\nSELECT * FROM (\n" + "\nUNION ALL ".join([
    _overflow("git_status", "git_status", {"item_id": 128, "item_display_name": 256, "item_type": 64,
                                           "git_sync_state": 64, "workspace_version": 128,
                                           "remote_version": 128, "workspace_id": 128}),
    _overflow("stage_items", "downstream", {"workspace_id": 128, "stage": 32, "item_id": 128,
                                            "item_display_name": 256, "item_type": 64}),
    _overflow("deployments", "deployments", {"operation_id": 128, "item_display_name": 256, "item_type": 64,
                                             "source_stage": 32, "target_stage": 32, "operation_status": 32,
                                             "triggered_by": 256, "item_deploy_status": 32,
                                             "pre_deployment_state": 64}),
    _overflow("assessment", "assessment", {"item_id": 128, "item_display_name": 256, "item_type": 64,
                                           "git_sync_state": 64, "severity": 16, "last_commit_by": 256,
                                           "last_commit_msg": 512, "promoted_to_stage": 32, "promoted_from_stage": 32,
                                           "promoted_by": 256, "operation_id": 128}),
]) + "\n) WHERE over > 0"

COMPLIANCE_TREND_SQL = _with(EVERY_COMPLETE, *_CHAIN[1:]) + """
SELECT l.pipeline_id, l.scan_id, l.as_of,
       coalesce(a.n, 0)::BIGINT AS assessment_rows, coalesce(a.v, 0)::BIGINT AS violations,
       coalesce(a.c, 0)::BIGINT AS critical, coalesce(a.h, 0)::BIGINT AS high,
       coalesce(a.m, 0)::BIGINT AS medium, coalesce(a.lo, 0)::BIGINT AS low
FROM latest l LEFT JOIN (
  SELECT scan_id, count(*) n, count_if(is_violation) v, count_if(severity = 'CRITICAL') c,
         count_if(severity = 'HIGH') h, count_if(severity = 'MEDIUM') m, count_if(severity = 'LOW') lo
  FROM assessment GROUP BY ALL) a ON a.scan_id = l.scan_id"""

ITEM_SEVERITY_HISTORY_SQL = _with(EVERY_COMPLETE, *_CHAIN[1:]) + """
SELECT a.pipeline_id, a.scan_id, l.as_of, a.name_key,
       CASE max(CASE severity WHEN 'NONE' THEN 0 WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3
                              WHEN 'CRITICAL' THEN 4 END)
            WHEN 0 THEN 'NONE' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' ELSE 'CRITICAL' END
         AS severity,
       bool_or(is_violation) AS is_violation, count(*)::BIGINT AS rows
FROM assessment a JOIN latest l ON l.scan_id = a.scan_id
GROUP BY a.pipeline_id, a.scan_id, l.as_of, a.name_key"""

VIOLATION_CHANGES_SQL = _with(NEWEST_TWO, *_CHAIN[1:]) + """
, sides AS (
  SELECT a.pipeline_id, a.name_key,
         max(CASE WHEN l.generation = 1 THEN r END) AS new_rank, max(CASE WHEN l.generation = 2 THEN r END) AS old_rank
  FROM (SELECT *, CASE severity WHEN 'NONE' THEN 0 WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3
                                WHEN 'CRITICAL' THEN 4 END AS r FROM assessment) a
  JOIN latest l ON l.scan_id = a.scan_id GROUP BY ALL
)
SELECT pipeline_id, name_key,
       CASE old_rank WHEN 0 THEN 'NONE' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH'
                     WHEN 4 THEN 'CRITICAL' END AS old_severity,
       CASE new_rank WHEN 0 THEN 'NONE' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH'
                     WHEN 4 THEN 'CRITICAL' END AS new_severity,
       CASE WHEN coalesce(old_rank, 0) = 0 AND coalesce(new_rank, 0) <> 0 THEN 'new'
            WHEN coalesce(new_rank, 0) = 0 AND coalesce(old_rank, 0) <> 0 THEN 'resolved' ELSE 'changed' END AS change
FROM sides WHERE old_rank IS DISTINCT FROM new_rank"""

SCAN_ON_ARRIVAL_SQL = _with(*_CHAIN) + """
SELECT l.pipeline_id, l.scan_id, l.as_of, coalesce(a.n, 0)::BIGINT AS assessment_rows,
       coalesce(a.v, 0)::BIGINT AS violations
FROM latest l LEFT JOIN (SELECT scan_id, count(*) n, count_if(is_violation) v FROM assessment GROUP BY ALL) a
  ON a.scan_id = l.scan_id"""

DEPLOYMENT_LOG_UPSERT_SQL = f"""
WITH ok AS (SELECT DISTINCT * FROM operation_detail_docs WHERE body IS NOT NULL AND json_valid(body)),
newest AS (
  SELECT *, json_extract(body, '$.executionPlan.steps[*]') AS lst FROM (
    SELECT *, row_number() OVER (PARTITION BY operation_id ORDER BY landed_at DESC, scan_id DESC, sha256(body) DESC) rn
    FROM ok) WHERE rn = 1
),
with_steps AS (
  SELECT n.*, s.pos FROM newest n LEFT JOIN LATERAL (SELECT unnest(range(len(n.lst))) AS pos) s ON true
)
SELECT pipeline_id, operation_id, pos::INTEGER AS step_position, json_extract_string(body, '$.status') AS operation_status,
       json_extract_string(lst[pos + 1], '$.sourceAndTarget.sourceItemId') AS item_id,
       json_extract_string(lst[pos + 1], '$.sourceAndTarget.sourceItemDisplayName') AS item_display_name,
       CASE WHEN pos IS NOT NULL THEN {_type("json_extract_string(lst[pos + 1], '$.sourceAndTarget.itemType')")} END
         AS item_type,
       json_extract_string(lst[pos + 1], '$.status') AS item_deploy_status,
       json_extract_string(lst[pos + 1], '$.preDeploymentDiffState') AS pre_deployment_state,
       scan_id, landed_at
FROM with_steps"""

PROMOTION_LEAD_TIME_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, COMMITS) + """
, succeeded AS (SELECT * FROM deployments WHERE operation_status = 'Succeeded' AND name_key IS NOT NULL
                AND name_key <> '' AND completed_at IS NOT NULL)
SELECT c.pipeline_id, c.name_key, c.last_commit_id, c.last_commit_at,
       t.first_at AS promoted_to_test_at, (epoch_us(t.first_at) - epoch_us(c.last_commit_at)) / 3.6e9 AS hours_to_test,
       p.first_at AS promoted_to_prod_at, (epoch_us(p.first_at) - epoch_us(c.last_commit_at)) / 3.6e9 AS hours_to_prod
FROM last_commits c
LEFT JOIN LATERAL (SELECT min(completed_at) AS first_at FROM succeeded s WHERE s.scan_id = c.scan_id
                   AND s.name_key = c.name_key AND s.target_stage = 'Test' AND s.completed_at >= c.last_commit_at) t ON true
LEFT JOIN LATERAL (SELECT min(completed_at) AS first_at FROM succeeded s WHERE s.scan_id = c.scan_id
                   AND s.name_key = c.name_key AND s.target_stage = 'Prod' AND s.completed_at >= c.last_commit_at) p ON true
WHERE c.last_commit_at IS NOT NULL AND c.name_key <> ''"""

LISTINGS = f"""
listing_docs AS (SELECT DISTINCT * FROM workspace_item_docs WHERE body IS NOT NULL AND json_valid(body)),
listing_lists AS (
  SELECT l.*, CASE d.workspace_id WHEN l.dev_workspace_id THEN 'Dev' WHEN l.test_workspace_id THEN 'Test'
              WHEN l.prod_workspace_id THEN 'Prod' END AS stage, json_extract(d.body, '$.value[*]') AS lst
  FROM latest l JOIN listing_docs d USING (scan_id)
),
listed AS (
  SELECT pipeline_id, scan_id, triplet_name, as_of, stage, json_extract_string(v, '$.id') AS item_id,
         json_extract_string(v, '$.displayName') AS item_display_name, json_extract_string(v, '$.type') AS item_type,
         {_key("json_extract_string(v, '$.displayName')")} AS name_key, {_time("v", "$.modifiedDateTime")} AS modified_at,
         json_extract_string(v, '$.modifiedBy.id') AS modifier_id
  FROM (SELECT * EXCLUDE (lst), unnest(lst) AS v FROM listing_lists WHERE stage IS NOT NULL)
)"""

EDITS = """
baselines AS (
  SELECT scan_id, name_key, 'Dev' AS stage, max(commit_at) AS baseline_at FROM commit_items GROUP BY ALL
  UNION ALL
  SELECT scan_id, name_key, target_stage, max(completed_at) FROM deployments
  WHERE operation_status = 'Succeeded' AND name_key <> '' AND target_stage IN ('Test', 'Prod') GROUP BY ALL
), edits AS (
  SELECT i.*, b.baseline_at, (epoch_us(modified_at) - epoch_us(baseline_at)) / 3.6e9 AS drift_hours
  FROM listed i JOIN baselines b USING (scan_id, name_key, stage) WHERE modified_at > baseline_at
)"""

EDITS_OUTSIDE_PROCESS_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, COMMITS, LISTINGS, EDITS) + """
SELECT e.pipeline_id, stage, item_id, item_display_name, item_type, name_key, modified_at,
       coalesce(u.user_name, nullif(modifier_id, '')) AS modified_by, baseline_at, drift_hours,
       CASE WHEN drift_hours < 1 THEN '< 1 hour' WHEN drift_hours < 4 THEN '1 – 4 hours'
            WHEN drift_hours < 24 THEN '4 – 24 hours' WHEN drift_hours < 72 THEN '1 – 3 days' ELSE '3+ days' END AS drift_window
FROM edits e LEFT JOIN users u ON u.scan_id = e.scan_id AND u.user_id = e.modifier_id"""

DERIVE_DASHBOARD_TABLES_SQL = _with(*_CHAIN, LISTINGS) + f"""
, in_git AS (
  SELECT DISTINCT scan_id, {_key("json_extract_string(v, '$.metadata.displayName')")} AS name_key
  FROM (SELECT scan_id, unnest(json_extract(body, '$.value[*]')) AS v FROM repo_item_docs
        WHERE body IS NOT NULL AND json_valid(body))
), objects AS (
  SELECT *, stage = 'Dev' AS is_dev,
         EXISTS (SELECT 1 FROM listed o WHERE o.scan_id = i.scan_id AND o.name_key = i.name_key AND o.stage = 'Dev') AS d,
         EXISTS (SELECT 1 FROM listed o WHERE o.scan_id = i.scan_id AND o.name_key = i.name_key AND o.stage = 'Test') AS t,
         EXISTS (SELECT 1 FROM listed o WHERE o.scan_id = i.scan_id AND o.name_key = i.name_key AND o.stage = 'Prod') AS p,
         EXISTS (SELECT 1 FROM in_git g WHERE g.scan_id = i.scan_id AND g.name_key = i.name_key) AS g,
         EXISTS (SELECT 1 FROM git_status s WHERE s.scan_id = i.scan_id AND s.name_key = i.name_key
                 AND s.git_sync_state <> 'Committed') AS pending,
         EXISTS (SELECT 1 FROM assessment a WHERE a.scan_id = i.scan_id AND a.name_key = i.name_key
                 AND a.v1_uncommitted_in_dev) AS v1,
         EXISTS (SELECT 1 FROM assessment a WHERE a.scan_id = i.scan_id AND a.name_key = i.name_key
                 AND a.v2_promoted_while_dirty) AS v2
  FROM listed i
), broken AS (
  SELECT DISTINCT triplet_name, item_display_name FROM objects
  WHERE (is_dev AND v1) OR (NOT is_dev AND (v2 OR NOT (d OR g)))
)
SELECT o.triplet_name, stage AS workspace, item_type AS object_type, o.item_display_name AS object_name,
       CASE WHEN pending THEN 'Unsynced' ELSE 'Synced' END AS sync_state, d AS exists_in_dev, t AS exists_in_test,
       p AS exists_in_prod, g AS exists_in_git, modified_at AS last_modified,
       CASE WHEN b.triplet_name IS NULL THEN 'No' ELSE 'Yes' END AS has_violation
FROM objects o LEFT JOIN broken b ON b.triplet_name = o.triplet_name AND b.item_display_name = o.item_display_name"""

STAGE_ALIAS_FALSE_ALARMS_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, DOWNSTREAM, PROMOTIONS) + """
, renamed AS (
  SELECT scan_id, name_key, completed_at, CASE target_stage WHEN 'Development' THEN 'Dev' WHEN 'Production' THEN 'Prod'
                                          ELSE target_stage END AS stage FROM promotions
), verified AS (SELECT scan_id, name_key, stage, max(completed_at) AS last_promoted_at FROM renamed GROUP BY ALL)
SELECT pipeline_id, stage, item_id, item_display_name, item_type, name_key, severity, last_promoted_at
FROM unverified JOIN verified USING (scan_id, name_key, stage)"""

DEPLOYED_VERSIONS_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, COMMITS) + """
, done AS (SELECT pipeline_id, scan_id, name_key, target_stage AS stage, completed_at FROM deployments
           WHERE operation_status = 'Succeeded' AND name_key <> '' AND completed_at IS NOT NULL),
newest AS (SELECT pipeline_id, scan_id, name_key, stage, max(completed_at) AS promoted_at FROM done
           WHERE stage IN ('Test', 'Prod') GROUP BY ALL),
held AS (
  SELECT n.*, CASE stage WHEN 'Test' THEN promoted_at ELSE
    (SELECT max(completed_at) FROM done d WHERE d.scan_id = n.scan_id AND d.name_key = n.name_key AND d.stage = 'Test'
       AND d.completed_at <= n.promoted_at) END AS content_at FROM newest n
)
SELECT h.pipeline_id, h.name_key, h.stage, h.promoted_at, h.content_at, c.commit_id, c.commit_at,
       CASE WHEN h.content_at IS NOT NULL THEN
         (SELECT count(DISTINCT commit_id) FROM commit_items i WHERE i.scan_id = h.scan_id AND i.name_key = h.name_key
            AND i.commit_at > h.content_at) END AS commits_behind
FROM held h LEFT JOIN LATERAL (
  SELECT commit_id, commit_at FROM commit_items i WHERE i.scan_id = h.scan_id AND i.name_key = h.name_key
    AND i.commit_at <= h.content_at ORDER BY commit_at DESC, commit_id DESC LIMIT 1) c ON true"""

DRILL_THROUGH_PAGE_SQL = """
SELECT i.*, (SELECT min(violation_type) FROM violations v WHERE v.workspace = 'Dev' AND v.object_name = i.object_name
               AND v.triplet_name = i.triplet_name) AS violation_flag,
       (SELECT count(*) FROM violations v WHERE v.workspace = 'Dev' AND v.object_name = i.object_name
          AND v.triplet_name = i.triplet_name) AS violation_records
FROM (SELECT DISTINCT triplet_name, workspace, object_type, object_name, sync_state, exists_in_dev, exists_in_test,
             exists_in_prod, exists_in_git, last_modified FROM inventory) i
WHERE object_type IN ('Report', 'SemanticModel') AND violation_records > 0"""

INVENTORY_UNDER_SLICERS_SQL = """
WITH chosen AS (
  SELECT * FROM inventory i WHERE workspace IN ('Test', 'Prod') AND EXISTS (
    SELECT 1 FROM violations v WHERE v.object_name = i.object_name AND v.triplet_name = i.triplet_name)
), levels AS (SELECT 'all' AS level, NULL AS triplet UNION ALL SELECT DISTINCT 'triplet', triplet_name FROM chosen),
cards AS (
  SELECT level, triplet, count(c.object_name) AS objects, count_if(exists_in_dev) AS in_dev,
         count_if(exists_in_git) AS git_backed, count_if(exists_in_test) AS in_test, count_if(exists_in_prod) AS in_prod,
         count_if(sync_state = 'Synced' AND exists_in_dev AND exists_in_test AND exists_in_prod) AS fully_synced
  FROM levels LEFT JOIN chosen c ON level = 'all' OR c.triplet_name = triplet GROUP BY ALL
)
SELECT level, triplet AS triplet_name, nullif(objects, 0) AS objects,
       nullif((SELECT count(*) FROM violations v WHERE EXISTS (
         SELECT 1 FROM chosen c WHERE c.object_name = v.object_name AND (level = 'all' OR c.triplet_name = triplet))), 0)
         AS violations,
       nullif(in_dev, 0) AS in_dev, nullif(git_backed, 0) AS git_backed, nullif(fully_synced, 0) AS fully_synced,
       100.0 * nullif(in_test, 0) / nullif(in_dev, 0) AS test_coverage,
       100.0 * nullif(in_prod, 0) / nullif(in_dev, 0) AS prod_coverage
FROM cards"""

REPOSITORY = f"""
repository_docs AS (SELECT DISTINCT * FROM repo_item_docs WHERE body IS NOT NULL AND json_valid(body)),
repository AS (
  SELECT pipeline_id, scan_id, json_extract_string(v, '$.path') AS path,
         json_extract_string(v, '$.metadata.displayName') AS item_display_name,
         {_type("json_extract_string(v, '$.metadata.type')")} AS item_type,
         {_key("json_extract_string(v, '$.metadata.displayName')")} AS name_key
  FROM (SELECT l.pipeline_id, l.scan_id, unnest(json_extract(d.body, '$.value[*]')) AS v
        FROM latest l JOIN repository_docs d USING (scan_id))
)"""

FULL_GIT_STATUS_SQL = _with(LATEST, GIT_STATUS, LISTINGS, REPOSITORY) + f"""
, dev AS (SELECT * EXCLUDE (item_type), {_type("item_type")} AS item_type FROM listed WHERE stage = 'Dev'),
known AS (
  SELECT scan_id, EXISTS (SELECT 1 FROM status_docs_ok d WHERE d.scan_id = l.scan_id) AS has_status,
         EXISTS (SELECT 1 FROM repository_docs d WHERE d.scan_id = l.scan_id) AS has_repository,
         EXISTS (SELECT 1 FROM listing_docs d WHERE d.scan_id = l.scan_id AND d.workspace_id = l.dev_workspace_id) AS has_dev
  FROM latest l
)
SELECT pipeline_id, item_id, item_display_name, item_type, name_key, git_sync_state FROM git_status
UNION ALL
SELECT pipeline_id, item_id, item_display_name, item_type, name_key,
       CASE WHEN NOT has_status OR NOT has_repository THEN 'Unknown'
            WHEN EXISTS (SELECT 1 FROM repository r WHERE r.scan_id = d.scan_id AND r.name_key = d.name_key
                         AND r.item_type = d.item_type) THEN 'Committed' ELSE 'NotInGit' END
FROM dev d JOIN known USING (scan_id)
WHERE NOT EXISTS (SELECT 1 FROM git_status g WHERE g.scan_id = d.scan_id AND g.item_id = d.item_id)
UNION ALL
SELECT pipeline_id, NULL, item_display_name, item_type, name_key, CASE WHEN has_dev THEN 'NotInWorkspace' ELSE 'Unknown' END
FROM repository r JOIN known USING (scan_id)
WHERE NOT EXISTS (SELECT 1 FROM dev d WHERE d.scan_id = r.scan_id AND d.name_key = r.name_key AND d.item_type = r.item_type)
  AND NOT EXISTS (SELECT 1 FROM git_status g WHERE g.scan_id = r.scan_id AND g.name_key = r.name_key
                  AND g.item_type = r.item_type)"""

DIRTY_PROMOTION_CHECK_SQL = _with(*_CHAIN, LISTINGS) + """
, edited AS (SELECT scan_id, item_id, max(modified_at) AS modified_at FROM listed WHERE stage = 'Dev' GROUP BY ALL),
arrived AS (SELECT scan_id, name_key, last_promoted_at AS left_dev_at FROM promotions_by_stage WHERE target_stage = 'Test')
SELECT a.pipeline_id, a.item_id, a.item_display_name, a.item_type, a.name_key, a.severity, modified_at, left_dev_at,
       CASE WHEN modified_at <= left_dev_at THEN 'confirmed' WHEN modified_at > left_dev_at THEN 'edited_later'
            ELSE 'unknown' END AS verdict
FROM assessment a LEFT JOIN edited USING (scan_id, item_id) LEFT JOIN arrived USING (scan_id, name_key)
WHERE a.v2_promoted_while_dirty"""

UNPROVEN_CLEARANCES_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, DOWNSTREAM, PROMOTIONS) + f"""
, judged AS (
  SELECT d.*, count(p.operation_status) AS clearing_steps, bool_or(p.item_type = {_type("d.item_type")}) AS same_type,
         coalesce(bool_or(p.item_type = {_type("d.item_type")} AND p.item_deploy_status = 'Succeeded'), false) AS proven
  FROM downstream d JOIN promotions p ON p.scan_id = d.scan_id AND p.name_key = d.name_key AND p.target_stage = d.stage
  GROUP BY ALL
)
SELECT pipeline_id, stage, item_id, item_display_name, item_type, name_key,
       CASE WHEN same_type THEN 'failed_step' ELSE 'other_type' END AS reason, clearing_steps
FROM judged WHERE NOT proven"""

DEPLOYMENT_PERFORMANCE_SQL = _with(LATEST, STAGES, USERS, OPERATIONS) + """
, ended AS (SELECT DISTINCT pipeline_id, operation_id, target_stage AS stage, operation_status, completed_at FROM operations
            WHERE completed_at IS NOT NULL),
recovered AS (
  SELECT e.*, operation_status IS NOT DISTINCT FROM 'Failed' AS is_failed,
         (SELECT min(completed_at) FROM ended s WHERE s.pipeline_id = e.pipeline_id AND s.stage = e.stage
            AND s.operation_status = 'Succeeded' AND s.completed_at > e.completed_at) AS recovered_at
  FROM ended e
)
SELECT pipeline_id, stage, CAST(date_trunc('week', completed_at) AS DATE) AS week, count(*) AS operations,
       count_if(is_failed) AS failed, 100.0 * count_if(is_failed) / count(*) AS failure_rate,
       avg((epoch_us(recovered_at) - epoch_us(completed_at)) / 3.6e9) FILTER (is_failed) AS recovery_hours,
       count_if(is_failed AND recovered_at IS NULL) AS unrecovered
FROM recovered GROUP BY ALL"""

MEASURES_BY_CONTEXT_SQL = """
WITH i AS (SELECT * FROM inventory WHERE object_type IN ('Report', 'SemanticModel')),
contexts AS (
  SELECT 'all' AS grouping, NULL AS value_1, NULL AS value_2
  UNION ALL SELECT DISTINCT 'inventory', workspace, triplet_name FROM i
  UNION ALL SELECT DISTINCT 'violations', triplet_name, violation_type FROM violations
            WHERE workspace IN ('Test', 'Prod') AND object_name IN (SELECT object_name FROM i)
), objects AS (
  SELECT c.*, i.* FROM contexts c JOIN i ON c.grouping <> 'inventory' OR (i.workspace = value_1 AND i.triplet_name = value_2)
), records AS (
  SELECT c.*, v.*, v.triplet_name = value_1 OR c.grouping <> 'violations' AS own_triplet,
         v.violation_type = value_2 OR c.grouping <> 'violations' AS own_type,
         v.workspace IN (SELECT o.workspace FROM objects o WHERE o.grouping = c.grouping
           AND o.value_1 IS NOT DISTINCT FROM c.value_1 AND o.value_2 IS NOT DISTINCT FROM c.value_2) AS in_workspaces
  FROM contexts c JOIN violations v ON EXISTS (SELECT 1 FROM objects o WHERE o.grouping = c.grouping
    AND o.value_1 IS NOT DISTINCT FROM c.value_1 AND o.value_2 IS NOT DISTINCT FROM c.value_2 AND o.object_name = v.object_name)
), cards AS (
  SELECT grouping, value_1, value_2, count(*) AS objects, nullif(count_if(exists_in_dev), 0) AS in_dev,
         nullif(count_if(exists_in_git), 0) AS git_backed, nullif(count_if(exists_in_test), 0) AS test,
         nullif(count_if(exists_in_prod), 0) AS prod,
         nullif(count_if(sync_state = 'Synced' AND exists_in_dev AND exists_in_test AND exists_in_prod), 0) AS fully_synced
  FROM objects GROUP BY ALL
), totals AS (
  SELECT grouping, value_1, value_2,
         nullif(count_if(own_triplet AND own_type AND workspace IN ('Test', 'Prod')), 0) AS total_violations,
         nullif(count_if(own_triplet AND violation_type = 'ORPHANED_OBJECT' AND workspace IN ('Test', 'Prod')), 0)
           AS critical_orphans,
         nullif(count_if(own_triplet AND own_type AND in_workspaces), 0) AS in_workspaces
  FROM records GROUP BY ALL
), tops AS (
  SELECT grouping, value_1, value_2, arg_min(violation_type, (-n, violation_type)) AS top_violation_type FROM (
    SELECT grouping, value_1, value_2, violation_type, count(*) AS n FROM records
    WHERE own_triplet AND own_type AND workspace IN ('Test', 'Prod') GROUP BY ALL) GROUP BY ALL
)
SELECT c.grouping, c.value_1, c.value_2, objects, in_dev, git_backed, fully_synced, 100.0 * test / in_dev AS test_coverage,
       100.0 * prod / in_dev AS prod_coverage, total_violations, critical_orphans, top_violation_type,
       100.0 * (objects - coalesce(total_violations, 0)) / objects AS compliance_rate,
       100.0 * (objects - coalesce(in_workspaces, 0)) / objects AS workspace_compliance_rate
FROM contexts c
LEFT JOIN cards k ON k.grouping = c.grouping AND k.value_1 IS NOT DISTINCT FROM c.value_1 AND k.value_2 IS NOT DISTINCT FROM c.value_2
LEFT JOIN totals t ON t.grouping = c.grouping AND t.value_1 IS NOT DISTINCT FROM c.value_1 AND t.value_2 IS NOT DISTINCT FROM c.value_2
LEFT JOIN tops p ON p.grouping = c.grouping AND p.value_1 IS NOT DISTINCT FROM c.value_1 AND p.value_2 IS NOT DISTINCT FROM c.value_2"""

SLICER_CHOICES_SQL = """
WITH v AS (SELECT *, violation_type IN ('ORPHANED_OBJECT', 'UNSYNCED') AS a, workspace = 'Test' AS b FROM violations),
i AS (
  SELECT *, CASE WHEN a THEN 'Yes' ELSE 'No' END AS has_violation FROM (
    SELECT *, workspace = 'Prod' AS b, EXISTS (SELECT 1 FROM violations v WHERE v.object_name = i.object_name
                                               AND v.triplet_name = i.triplet_name) AS a FROM inventory i)
), offered AS (
  SELECT 'violations' AS page, 'violation_type' AS slicer, violation_type AS value, a AS selected FROM v WHERE b
  UNION SELECT 'violations', 'workspace', workspace, b FROM v WHERE a
  UNION SELECT 'violations', 'object_type', object_type, false FROM v WHERE a AND b
  UNION SELECT 'violations', 'triplet_name', triplet_name, false FROM v WHERE a AND b
  UNION SELECT 'inventory', 'has_violation', has_violation, a FROM i WHERE b
  UNION SELECT 'inventory', 'workspace', workspace, b FROM i WHERE a
  UNION SELECT 'inventory', 'object_type', object_type, false FROM i WHERE a AND b
  UNION SELECT 'inventory', 'triplet_name', triplet_name, false FROM i WHERE a AND b
)
SELECT * FROM offered WHERE value IS NOT NULL"""

ACCESS_REVIEW_SQL = _with(LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, COMMITS, LISTINGS, EDITS) + """
, assigned AS (
  SELECT scan_id, pipeline_id, ['Dev', 'Test', 'Prod'][ws_rank + 1] AS stage,
         json_extract_string(v, '$.principal.id') AS user_id, json_extract_string(v, '$.role') AS role
  FROM (SELECT *, unnest(lst) AS v FROM role_lists)
), strongest AS (
  SELECT *, row_number() OVER (PARTITION BY scan_id, stage, user_id ORDER BY CASE role WHEN 'Admin' THEN 1 WHEN 'Member' THEN 2
    WHEN 'Contributor' THEN 3 WHEN 'Viewer' THEN 4 ELSE 5 END, role NULLS LAST) AS rn
  FROM assigned WHERE user_id <> ''
), counted AS (
  SELECT s.*, u.user_name,
    (SELECT count(*) FROM listed i WHERE i.scan_id = s.scan_id AND i.stage = s.stage AND i.modifier_id = s.user_id) AS items_edited,
    (SELECT count(*) FROM edits e WHERE e.scan_id = s.scan_id AND e.stage = s.stage AND e.modifier_id = s.user_id) AS edits_outside,
    (SELECT count(DISTINCT json_extract_string(o, '$.id')) FROM (
       SELECT scan_id, unnest(json_extract(body, '$.value[*]')) AS o FROM operation_docs WHERE json_valid(body)) d
     WHERE d.scan_id = s.scan_id AND json_extract_string(o, '$.performedBy.id') = s.user_id) AS deployments
  FROM strongest s LEFT JOIN users u ON u.scan_id = s.scan_id AND u.user_id = s.user_id WHERE rn = 1
)
SELECT pipeline_id, stage, user_id, user_name, role, items_edited, edits_outside, deployments,
       coalesce(role IN ('Admin', 'Member', 'Contributor'), false) AND items_edited + deployments = 0 AS unused
FROM counted"""

ARRIVALS = """
changed AS (
  SELECT DISTINCT c.pipeline_id, c.scan_id, c.commit_id, m.commit_at, r.name_key, r.item_type
  FROM commit_items c JOIN repository r ON r.scan_id = c.scan_id AND starts_with(c.path, r.path || '/')
  JOIN (SELECT scan_id, commit_id, max(commit_at) AS commit_at FROM commit_items GROUP BY ALL) m
    ON m.scan_id = c.scan_id AND m.commit_id = c.commit_id
  WHERE r.name_key <> '' AND m.commit_at IS NOT NULL
), promoted AS (
  SELECT scan_id, name_key, item_type, target_stage, completed_at FROM deployments WHERE operation_status = 'Succeeded'
), in_test AS (
  SELECT c.*, (SELECT min(completed_at) FROM promoted p WHERE p.scan_id = c.scan_id AND p.name_key = c.name_key
    AND p.item_type = c.item_type AND target_stage = 'Test' AND completed_at >= commit_at) AS test_at FROM changed c
), arrivals AS (
  SELECT c.*, (SELECT min(completed_at) FROM promoted p WHERE p.scan_id = c.scan_id AND p.name_key = c.name_key
    AND p.item_type = c.item_type AND target_stage = 'Prod' AND completed_at >= test_at) AS prod_at FROM in_test c
)"""

_ROLLOUT = (LATEST, STAGES, USERS, OPERATIONS, DEPLOYMENTS, COMMITS, REPOSITORY, ARRIVALS)

COMMIT_ROLLOUT_SQL = _with(*_ROLLOUT) + """
, staged AS (
  SELECT *, 'Test' AS stage, test_at AS reached_at FROM arrivals UNION ALL SELECT *, 'Prod', prod_at FROM arrivals
)
SELECT pipeline_id, commit_id, stage, commit_at, count(*) AS items, count(reached_at) AS arrived,
       CASE count(reached_at) WHEN 0 THEN 'none' WHEN count(*) THEN 'complete' ELSE 'partial' END AS state,
       CASE WHEN count(reached_at) = count(*) THEN max(reached_at) END AS complete_at
FROM staged GROUP BY pipeline_id, commit_id, stage, commit_at"""

RELEASE_GROUPS_SQL = _with(*_ROLLOUT).replace("WITH", "WITH RECURSIVE", 1) + """
, waiting AS (
  SELECT pipeline_id, commit_id, commit_at, {'name_key': name_key, 'item_type': item_type} AS item FROM arrivals WHERE test_at IS NULL
), ties AS (
  SELECT DISTINCT a.pipeline_id, a.item AS one, b.item AS other FROM waiting a JOIN waiting b USING (pipeline_id, commit_id)
), reach AS (
  SELECT pipeline_id, one, other FROM ties
  UNION SELECT r.pipeline_id, r.one, t.other FROM reach r JOIN ties t ON t.pipeline_id = r.pipeline_id AND t.one = r.other
), groups AS (
  SELECT pipeline_id, one AS item, min(other) AS head, count(*) AS group_items FROM reach GROUP BY ALL
), commits AS (
  SELECT pipeline_id, head, count(DISTINCT commit_id) AS group_commits, min(commit_at) AS oldest_commit_at
  FROM waiting JOIN groups USING (pipeline_id, item) GROUP BY ALL
)
SELECT pipeline_id, item.name_key AS name_key, item.item_type AS item_type, head.name_key || '.' || head.item_type AS group_name,
       group_items, group_commits, oldest_commit_at
FROM groups JOIN commits USING (pipeline_id, head)"""

EXAMINED = """
latest AS (
  SELECT scan_id, pipeline_id, as_of, triplet_name, repo_name, dev_workspace_id, test_workspace_id, prod_workspace_id
  FROM (SELECT *, max({'a': as_of, 's': scan_id}) OVER (PARTITION BY pipeline_id ORDER BY landed_at, scan_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM scan_runs WHERE complete AND as_of IS NOT NULL)
  WHERE seen IS NULL OR {'a': as_of, 's': scan_id} > seen
)"""

CRITICAL_ALERTS_SQL = _with(EXAMINED, *_CHAIN[1:]) + """
, critical AS (
  SELECT pipeline_id, scan_id, name_key, min(item_display_name) AS item_display_name
  FROM assessment WHERE severity = 'CRITICAL' GROUP BY ALL
), steps AS (
  SELECT scan_id, as_of, lag(scan_id) OVER (PARTITION BY pipeline_id ORDER BY as_of, scan_id) AS previous FROM latest
)
SELECT c.pipeline_id, c.scan_id, c.name_key, s.as_of, c.item_display_name FROM critical c JOIN steps s USING (scan_id)
WHERE NOT EXISTS (SELECT 1 FROM critical p WHERE p.scan_id = s.previous AND p.name_key = c.name_key)"""

# Reference SQL by query name.
REFERENCE_SQL: dict[str, str] = {
    name[:-4].lower(): value for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_")
}
