"""Jobs over the booking tables. Each job takes (spark, folder), reads the tables it needs
from ``folder`` and returns a lazy DataFrame; jobs that write outputs say so."""
