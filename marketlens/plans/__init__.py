"""The jobs: each public function takes a session and the folder holding the
tables (plus optional parameters) and returns a DataFrame."""
