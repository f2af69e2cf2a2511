"""Reading feeds, landing files and tables; writing stage and mart tables."""
