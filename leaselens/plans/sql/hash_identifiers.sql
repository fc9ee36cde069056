-- MD5 match keys of mobile and id number.
select id, md5(mobile) as mobile_md5, md5(id_card_num) as id_card_md5 from renters
