-- Each link in both directions.
-- Uses: account_links
SELECT unnest([user_a, user_b]) AS node, unnest([user_b, user_a]) AS neighbour FROM account_links
