-- One line per deployment pipeline from the installed reporting views.
WITH waiting AS (
  SELECT pipeline_id, max(hours_since_commit) AS oldest_wait_hours FROM pending_promotions GROUP BY pipeline_id
), per_type AS (
  SELECT pipeline_id, item_type, sum(total) AS total FROM item_type_breakdown
  WHERE item_type IS NOT NULL GROUP BY pipeline_id, item_type
), worst AS (
  SELECT pipeline_id, min_by(item_type, struct(-total, item_type)) AS worst_item_type FROM per_type GROUP BY pipeline_id
), dirty AS (
  SELECT pipeline_id, count_if(promoted_while_dirty = 'Yes') AS dirty_items FROM violation_summary GROUP BY pipeline_id
), direct AS (
  SELECT pipeline_id, count(*) AS direct_edits FROM direct_edits GROUP BY pipeline_id
), failures AS (
  SELECT pipeline_id, count(DISTINCT operation_id) AS failed_operations FROM deployments_with_status
  WHERE operation_status = 'Failed' GROUP BY pipeline_id
), nobody AS (
  SELECT pipeline_id, sum(total) AS unattributed FROM violations_by_person WHERE person = 'Unknown' GROUP BY pipeline_id
)
SELECT pipeline_id, sync_rate, violations, critical, prod_direct_edits, pending, oldest_wait_hours, worst_item_type,
       coalesce(dirty_items, 0) AS dirty_items, coalesce(direct_edits, 0) AS direct_edits,
       coalesce(failed_operations, 0) AS failed_operations, coalesce(unattributed, 0) AS unattributed
FROM git_health_summary
LEFT JOIN waiting USING (pipeline_id)
LEFT JOIN worst USING (pipeline_id)
LEFT JOIN dirty USING (pipeline_id)
LEFT JOIN direct USING (pipeline_id)
LEFT JOIN failures USING (pipeline_id)
LEFT JOIN nobody USING (pipeline_id)
