"""Jobs: each function takes a session and a source folder and returns the
DataFrame of one report or model, built lazily from the raw tables."""
