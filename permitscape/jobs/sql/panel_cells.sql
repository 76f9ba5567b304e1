-- uses: joined_panel, build_panel
SELECT stage, column_name, value
FROM (
    SELECT 'joined' AS stage, COLUMNS(*)::VARCHAR FROM joined_panel
    UNION ALL
    SELECT 'finished', COLUMNS(*)::VARCHAR FROM build_panel
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
