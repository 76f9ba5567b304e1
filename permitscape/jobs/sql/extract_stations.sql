SELECT nullif(COLUMNS(*), '') FROM subway_stations
