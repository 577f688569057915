"""Transform the raw tables of both sources into the six tables of the film data model."""
