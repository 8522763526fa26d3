-- Symbols of the default product list: entries trimmed of white space, blanks dropped, case kept.
WITH entries AS (
    SELECT trim(entry, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS product_id, "position"
    FROM product_lists
    WHERE list_name = 'default'
)
SELECT product_id, min("position") AS first_position
FROM entries
WHERE product_id <> ''
GROUP BY product_id
