WITH linked AS (
    SELECT u."user" AS login, min(u.parent) AS branch, count(DISTINCT u.parent) AS n_branches
    FROM branch_users u
    WHERE u.parent IN (SELECT name FROM branches)
    GROUP BY u."user"
)
SELECT login, branch, warehouse, n_branches
FROM linked JOIN branches ON name = branch
