-- needs: direct_edges
SELECT a.parent_id, a.child_id AS middle_id, b.child_id
FROM direct_edges a
JOIN direct_edges b ON b.parent_id = a.child_id
JOIN direct_edges shortcut ON shortcut.parent_id = a.parent_id AND shortcut.child_id = b.child_id
WHERE (SELECT count(*) FROM direct_edges e WHERE e.parent_id = a.child_id) = 1
