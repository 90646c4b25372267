SELECT user_id,
       CASE WHEN row_number() OVER (ORDER BY user_id) <= floor(0.8 * count(*) OVER ()) THEN 'train'
            ELSE 'holdout' END AS split
FROM next_order
