{{plans/master_rows}}
