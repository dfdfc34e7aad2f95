"""Jobs: read the tables of a data folder and run one operator chain end to end."""
