-- Each account with everyone it can reach through shared contacts.
WITH RECURSIVE contacts AS (
    SELECT userid, unnest([
        'email ' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM ticket_users
),
reach AS (
    SELECT userid, userid AS other FROM ticket_users
    UNION SELECT reach.userid, b.userid FROM reach JOIN contacts a ON a.userid = other JOIN contacts b USING (contact)
),
spend AS (SELECT buyerid AS other, sum(pricepaid) AS spent FROM ticket_sales GROUP BY 1)
SELECT userid AS user_id, min(other) AS person_id, count(*) AS accounts,
    coalesce(sum(spent), 0)::DECIMAL(18, 2) AS person_spent
FROM reach LEFT JOIN spend USING (other)
GROUP BY 1
