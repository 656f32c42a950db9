SELECT pcd7, nullif(nullif(trim(COLUMNS(* EXCLUDE (pcd7)), ' '), ''), 'NA') FROM postcode_directory
