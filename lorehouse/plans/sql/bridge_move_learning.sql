-- needs: bridge_creature_moves
SELECT
    creature_id,
    move_name,
    coalesce(
        MAP {
            'level-up': 'Level Up',
            'machine': 'TM/HM',
            'egg': 'Egg Move',
            'tutor': 'Move Tutor',
            'evolution': 'Evolution',
            'form-change': 'Form Change'
        }[learn_method],
        'Other'
    ) AS learn_method_type,
    (level_learned_at = 1 OR learn_method = 'evolution') IS true AS is_natural_move,
    move_priority = 'Signature' AS is_signature_move
FROM bridge_creature_moves
