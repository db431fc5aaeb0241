WITH states AS (
    SELECT dense_rank() OVER (ORDER BY snapshot_at) AS snapshot_no, snapshot_version, id,
        list_sort(list(DISTINCT COLUMNS(['district', 'price', 'title', 'description', 'is_taken', 'category'])))
    FROM (${import_request_archive})
    GROUP BY snapshot_at, snapshot_version, id
),
compared AS (
    SELECT coalesce(b.snapshot_no, a.snapshot_no + 1) AS snapshot_no, coalesce(b.id, a.id) AS id,
        CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        concat_ws(',',
            if(a.district = b.district, NULL, 'district'), if(a.price = b.price, NULL, 'price'),
            if(a.title = b.title, NULL, 'title'), if(a.description = b.description, NULL, 'description'),
            if(a.is_taken = b.is_taken, NULL, 'is_taken'), if(a.category = b.category, NULL, 'category')
        ) AS differing
    FROM states a FULL JOIN states b ON b.id = a.id AND b.snapshot_no = a.snapshot_no + 1
)
SELECT snapshot_version, id, change_type, if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared JOIN (SELECT DISTINCT snapshot_no, snapshot_version FROM states) USING (snapshot_no)
WHERE snapshot_no > 1 AND differing <> ''
