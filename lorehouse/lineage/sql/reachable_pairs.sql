-- needs: direct_edges
WITH RECURSIVE reached(ancestor, descendant, distance) USING KEY (ancestor, descendant) AS (
    SELECT parent_id, child_id, 1
    FROM direct_edges
    UNION ALL
    SELECT DISTINCT r.ancestor, child_id, r.distance + 1
    FROM reached r
    JOIN direct_edges ON parent_id = r.descendant
    ANTI JOIN recurring.reached known ON known.ancestor = r.ancestor AND known.descendant = child_id
)
FROM reached
