-- Posts with defaults in the columns that their insert omitted.
SELECT post_id,
       if(list_contains(left_out, 'published_at'), TIMESTAMP '2024-12-02 12:00:00', published_at)
           AS published_at,
       title,
       if(list_contains(left_out, 'is_shared'), false, is_shared) AS is_shared
FROM posts
