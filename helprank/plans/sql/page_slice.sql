-- The part of `ids` that a call's bounds select, as in a Python slice.
coalesce(
    [id FOR id, place IN ids
     IF place > if(page_start < 0, page_start + len(ids), page_start)
        AND place <= if(page_end < 0, page_end + len(ids), page_end)],
    []
)
