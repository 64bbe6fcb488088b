WITH x AS (SELECT product_id, CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END, '\bMEDICAL\b', 'MED', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END, '\bMEDICAL\b', 'MED', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END END, '\bCENTER\b', 'CTR', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END, '\bMEDICAL\b', 'MED', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END, '\bMEDICAL\b', 'MED', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END, '\bMEDICAL\b', 'MED', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END END, '\bCENTER\b', 'CTR', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END, '\bMEDICAL\b', 'MED', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END END END, '\bORTHOPEDIC\b', 'ORTHO', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END, '\bMEDICAL\b', 'MED', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END, '\bMEDICAL\b', 'MED', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END END, '\bCENTER\b', 'CTR', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END, '\bMEDICAL\b', 'MED', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END, '\bDEPARTMENT\b', 'DEPT', 'g') ELSE CASE WHEN length(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END) > 36 THEN regexp_replace(CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END, '\bPREMIUM\b', 'PREM', 'g') ELSE CASE WHEN length(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END) > 36 THEN regexp_replace(CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END, '\bSTANDARD\b', 'STD', 'g') ELSE CASE WHEN length(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) > 36 THEN regexp_replace(upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '\bSURGICAL\b', 'SURG', 'g') ELSE upper(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END END END END END END END AS d FROM products) SELECT product_id, rtrim(substr(d, 1, 36)) AS short_description FROM x
