FROM clean_agency
