-- over: archive one
SELECT actor FROM cohort
