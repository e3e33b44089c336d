-- uses: winning_changes
WITH RECURSIVE applied AS (
    SELECT w.*, user_id, subscription_id AS root, 1 AS depth
    FROM winning_changes w JOIN raw_subscriptions ON old_id = subscription_id
    UNION ALL
    SELECT w.*, user_id, root, depth + 1
    FROM winning_changes w JOIN applied a ON w.old_id = a.new_id
)
SELECT a.new_id AS subscription_id, a.user_id, a.new_plan AS plan_id, a.day AS start_date,
    b.day AS end_date, a.root AS root_subscription_id, a.depth
FROM applied a LEFT JOIN applied b ON b.old_id = a.new_id
