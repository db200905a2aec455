WITH changes AS (
    SELECT DISTINCT
        order_id, changed_at, change_id, is_deleted,
        CASE WHEN NOT is_deleted THEN order_status END AS status
    FROM order_changes
    WHERE order_id IS NOT NULL
), marked AS (
    SELECT
        *,
        is_deleted IS DISTINCT FROM lag(is_deleted) OVER life
            OR status IS DISTINCT FROM lag(status) OVER life AS begins
    FROM changes
    WINDOW life AS (PARTITION BY order_id ORDER BY changed_at, change_id)
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS number
    FROM marked
)
SELECT
    order_id, CAST(number AS INTEGER) AS version_no, status AS order_status, is_deleted,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY number) AS valid_to,
    count(*) AS change_count
FROM numbered
GROUP BY order_id, number, status, is_deleted
