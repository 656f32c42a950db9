-- uses: clean_directory
SELECT DISTINCT oa11cd, lsoa11cd, msoa11cd, ladcd, lsoa11nm, msoa11nm, ladnm FROM clean_directory
