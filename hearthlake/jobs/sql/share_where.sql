{{plans/four_decimals avg(if($1, 1, 0))}}
